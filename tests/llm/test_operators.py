"""Operators on small rows that the tests build, compared with plain Python. All texts are made up."""

import os
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tidemark.llm import decontaminate, jaccard_join, kd_sharding, language_id, line_dedup, order_minhash, pii, suffix_tree_lm
from tidemark.llm.piece_codec import PieceCodec, in_slices

WORDS = [f"w{i}" for i in range(40)]


def documents(spark, texts):
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, items string")


def test_benchmark_windows(spark):
    docs = documents(spark, [" ".join(WORDS), " ".join(WORDS[5:20]), "w1 w2", None, "", "Short Item!"])
    items = spark.createDataFrame([(1, " ".join(WORDS[5:20])), (2, "short item"), (None, "w1 w2"), (3, None)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {0: (40, 15, ["1"]), 1: (15, 15, ["1"]), 2: (2, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["2"])}


def test_personal_data(spark):
    text = "é a.b@c.org 10.0.0.1 999.1.1.1 or 4111 1111 1111 1111 +49 30 1234567"
    docs = documents(spark, [text, None, "\x01"])
    found = [r[0] for r in docs.orderBy("doc_id").select(pii.describe(pii.find_spans(F.col("text")))).collect()]
    assert found == ["email:2:11,ip:12:20,card:34:53,phone:54:68", "", ""]


def test_groups_of_near_copies(spark):
    long = [f"w{i}" for i in range(100)]
    docs = documents(spark, [" ".join(long), " ".join(long[:98] + ["x"]), " ".join(long[::-1]), " ".join(long), "", None, "a b", "A b"])
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6}


def test_near_copies_meet_in_many_short_lists(spark):
    random = Random(5)
    texts = [random.choices(WORDS, k=n) for n in (5, 6, 9, 14, 30, 60, 120, 250)]
    texts += [t + random.choices(WORDS, k=len(t) // 5 + more) for t in texts for more in (-1, 0, 1)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, j in [(i, j) for j in range(len(texts)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]:
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = jaccard_join.similar_groups(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group)) and len(set(group)) < len(group) - 5


def test_frequent_shingles_are_not_joined(spark):
    lists = [(99, i, 20, 7, i) for i in range(50)] + [(i // 2, i, 20, at, i) for i in range(50) for at in range(7)]
    met = jaccard_join._apart(spark.createDataFrame(lists, "x long, id long, n int, at int, root long"), 80)
    assert {(r.id, r.other) for r in met.collect()} == {(i, i + 1) for i in range(0, 50, 2)}


def test_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    passage, compared = "a passage of eleven words that all of these texts quote", []
    texts = [" ".join([passage, *(f"t{i}w{j}" for j in range(100))]) for i in range(20)]
    confirmed = jaccard_join._confirmed
    monkeypatch.setattr(jaccard_join, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    found = jaccard_join.similar_groups(documents(spark, texts)).collect()
    assert all(r.component_id == r.doc_id for r in found) and sum(compared) == 0


def test_repeated_lines(spark):
    docs = documents(spark, ["one two three four five\nunique to the first of them", "One, two three four five!\nhi\n\n\nHi!", None])
    found = [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == ["one two three four five\nunique to the first of them", "hi\n\n", None]


def test_one_changed_word_of_five_is_similar(spark):
    docs = documents(spark, [f"one two three four x{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)])
    assert line_dedup.drop_repeated_lines(docs).where("n_lines_removed = 1").count() == 299


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_rarity_counts_every_line(spark):
    forms = spark.createDataFrame([(i, [7, 8]) for i in range(1, 9)], "form_hash long, codes array<smallint>")
    middle = line_dedup._MIDDLE
    found = forms.select(F.slice(line_dedup._rarity(forms), middle + 7, 3)).first()[0]
    assert found == [0, 2197, 2197]  # 1000 * log(1 + 8)


def test_similar_lines_equal_brute_force(spark):
    random = Random(1)
    lines = []
    for n in range(5, 51):
        line = random.choices(WORDS, k=n)
        edited = list(line)
        for at in random.sample(range(n), n // 5 + n % 2):  # every other length has one edit too many
            edited[at] = random.choice(["new", "", edited[at] + " more"])
        lines += [line, " ".join(edited).split()]
    alike = [(i, j) for j in range(len(lines)) for i in range(j) if 5 * word_edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j]))]
    group = list(range(len(lines)))
    for i, j in alike:
        group = [group[i] if g == group[j] else g for g in group]
    removed = {j for j in range(len(lines)) if group[j] in group[:j]}
    letters = str.maketrans("0123456789", "abcdefghij")  # numbers would all be one word
    found = line_dedup.drop_repeated_lines(documents(spark, [" ".join(x).translate(letters) for x in lines]))
    assert len(removed) > 20 and {r.doc_id for r in found.where("n_lines_removed = 1").collect()} == removed


def test_short_and_unspaced_repeated_lines(spark):
    docs = documents(spark, ["All rights reserved.\n---\n* * *\n全著作権所有", "all rights reserved\n- - -\n***\n全著作権所有\n \u00a0\n \u00a0\nend"])
    found = [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == ["All rights reserved.\n---\n* * *\n全著作権所有", " \u00a0\n \u00a0\nend"]


def test_every_kmer_reaches_the_fingerprint(spark):
    docs = documents(spark, [f"word{i}" for i in range(100)] + ["", None, " "])
    signed = docs.select("text", order_minhash.fingerprint(F.col("text")).alias("slots")).collect()
    filled = [sum(s is not None for s in r.slots) for r in signed]
    assert filled == [1] * 100 + [0] * 3 and {len(r.slots) for r in signed} == {32}


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [f"text {i}" for i in range(160)] + [None])
    found = kd_sharding.shard(docs, shards=4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 161 and sizes.max() < 1.1 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_copies_share_a_shard(spark):
    texts = [f"text {i} " + "long " * (i % 50) for i in range(400)]
    found = kd_sharding.shard(documents(spark, texts * 3 + ["many copies"] * 1000), shards=8).toPandas()
    shards = found.groupby("text_crc32")["shard"].nunique().value_counts().to_dict()
    assert shards == {1: 401} and found["size"].sum() / 8 > 12 * 1000


def test_an_insertion_moves_no_other_kmers(spark):
    unspaced = "".join(Random(3).choices("abcdefghijklmnopqrst", k=4000))
    other = "".join(Random(4).choices("abcdefghijklmnopqrst", k=4000))
    texts = spark.createDataFrame([(unspaced, "x" + unspaced), (unspaced, other)], "a string, b string")
    signed = texts.select(order_minhash.fingerprint(F.col("a")).alias("a"), order_minhash.fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in signed.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] > 0.9 and near[1] < 0.1


def test_language_training_needs_little_memory():
    rng = np.random.default_rng(1)
    x = (rng.random((1000, 1 << language_id.BITS), np.float32) < 0.02).astype(np.uint8)
    tracemalloc.start()
    language_id.fit(x, ["a", "b"] * 500)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * x.size  # all vectors as fractions


def test_signs_are_no_language(spark):
    docs = documents(spark, ["½ ² ③", "½ a", "", None, "un texte", "a text"])
    model = language_id.train(docs)
    found = docs.select("doc_id", language_id.language(F.col("text"), model)["lang_pred"].alias("lang")).collect()
    assert {r.doc_id: r.lang for r in found} == {0: "und", 1: "en", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_pieces_equal_the_model_encoder():
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["", "  a", "x\ty\n\nz", "é日本 😀", "<s>hi</s>", "a" * 99, " " * 40 + "x", "It isn't 12345 unbelievable!"]
    encoded = PieceCodec(model).encode([*texts, None])
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert [list(ids) for ids in encoded[:-1]] == expected and encoded[-1] is None
    assert [PieceCodec(model).decode(ids) for ids in encoded[:-1]] == texts


def test_batches_are_encoded_in_slices():
    sizes, rows = [], pa.array([[i, i + 1] if i % 7 else None for i in range(2500)], pa.list_(pa.int32()))
    same = lambda batch: in_slices(batch, lambda some: sizes.append(len(some)) or some.to_pylist(), batch.type)
    assert same(rows).equals(rows) and same(rows[:0]).equals(rows[:0]) and same(rows[3:1200]).equals(rows[3:1200])
    assert max(sizes) == 1000


def test_contexts_grow_with_the_corpus(spark):
    texts = [f"a{i} b{i} c{i}" for i in range(1500)]
    docs = documents(spark, [*texts * 3, "a5 b5 c5", "c5 b5 a5", "new", "", None])
    found = {r.doc_id: r for r in suffix_tree_lm.score(docs, F.col("doc_id") < 4500).collect()}
    assert len(found) == 4505 and found[0].train_tokens == 18000
    assert all(found[i].score > found[i].base_score + 1 for i in range(4501))
    assert found[4501].score < found[4501].base_score
    assert [(found[i].n_tokens, found[i].n_known) for i in range(4500, 4505)] == [(4, 4), (4, 4), (2, 1), (1, 1), (1, 1)]
