"""Collocations, resampling and SimHash groups on small rows that the tests build, compared with plain Python. All texts are made up."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest
import xxhash

from tidemark.llm import ball_hashing, collocations, importance

SCHEMA = "doc_id long, text string, lang string, code long, place string, score double, rank int, n int, segment int"


def documents(spark, texts, langs=("en",)):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], 1, "x", 0.5, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_phrases(rows, most, least, percent):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], a)
        kept = []
        for p, a in often.items():
            score, _, l, r = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            if 100 * within[p] < percent * a:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most, frontier", [(2000, 20_000), (12, 20_000), (12, 3)])
def test_collocations_equal_brute_force(spark, monkeypatch, most, frontier):
    monkeypatch.setattr(collocations, "_FRONTIER", frontier)
    monkeypatch.setattr(collocations, "_BLOCK", 2000)
    random = Random(3)
    words = ["the", "of", "New", "york", "city", "état", "日本", "a\x0bb", "x-y", "hall", "\x00", "in"]
    texts = []
    for _ in range(300):
        parts = random.choices(words, weights=range(12, 0, -1), k=random.randrange(12))
        parts[2:2] = random.choice([[], [], ["in", "the", "light", "of"], ["new", "York", "city"], ["to", "be", "or", "not"]])
        texts.append("".join(w + random.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", "! "]) for w in parts))
    texts += [None, "", " .,", "the of " * 3000] + ["same words each time again"] * 40
    langs = ["en", None, "fr"]
    found = collocations.collocations(documents(spark, texts, langs), most, 5).collect()
    assert sorted(map(tuple, found)) == best_phrases([(t, langs[i % 3]) for i, t in enumerate(texts)], most, 5, 80)


def test_resampling_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "_SAMPLES", 50)
    random = Random(4)
    words = [f"w{i}" for i in range(50)] + ["É", "日本", "Zoë"]
    texts = [random.choice([" ", "-"]).join(random.choices(words[: random.choice([10, 53])], k=random.randrange(15, 60))) for _ in range(600)]
    texts += [texts[0]] * 300 + [None, "", "?!", "W1 " * 50_000]
    target = ["w1 w2 w3 日本", None, "w4_w5"]
    features = lambda text: [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))]
    s, t = Counter(b for x in texts for b in features(x)), Counter(b for x in target for b in features(x))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for i, text in enumerate(texts):
        found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) // 10], 1):
        row[4] = rank
    drawn = importance.resample(documents(spark, texts), documents(spark, target))
    assert sorted(map(list, drawn.collect())) == rows


def test_resampling_with_ties_and_missing_ids(spark):
    rows = [(None, 5), (None, 5), (3, 5), (3, 5), (1, 5), (2, 9), (4, 1), (5, None)]
    scored = spark.createDataFrame(rows, "doc_id long, score long").checkpoint()
    found = importance.rank_highest(scored, scored.score.isNotNull(), 90).collect()
    assert sorted((r.rank, r.doc_id) for r in found if r.rank) == [(1, 2), (2, None), (3, None), (4, 1), (5, 3), (6, 3)]
    assert len(found) == 8


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def components(codes):
    """The first place reachable from each place by codes that differ in at most three bits."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if group[i] != group[j] and (a ^ codes[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_simhash_groups_equal_brute_force(spark):
    random = Random(5)
    base = [f"Wörd{random.randrange(90)}" for _ in range(400)]
    texts = [" ".join(base)] * 20
    for _ in range(120):
        edited = list(base)
        edited[random.randrange(400)] = f"new{random.randrange(10)}"
        texts.append("\n".join(edited))
    texts += [None, "", " \t", "one", "One", "one two", "a b c", "x " * 70_000, "  y"]
    random.shuffle(texts)
    codes = [simhash(t) for t in texts]
    found = sorted(map(tuple, ball_hashing.near_duplicates(documents(spark, texts)).collect()))
    assert found == [(i, f"{code:016x}", root) for i, (code, root) in enumerate(zip(codes, components(codes)))]
    assert 5 < len({f[2] for f in found}) < len(set(codes))


def test_codes_that_differ_in_three_bits_are_linked(spark):
    random = Random(6)
    codes = set()
    for _ in range(150):
        code = random.getrandbits(64)
        codes.add(code)
        for _ in range(random.randrange(4)):
            for bit in random.sample(range(64), random.choice([1, 2, 3, 3, 4, 5])):
                code ^= 1 << bit
            codes.add(code)
    signed = sorted(c - (c >> 63 << 64) for c in codes)
    found = dict(ball_hashing.near_codes(spark.createDataFrame([(c,) for c in signed], "code long")).collect())
    unsigned = [c & (1 << 64) - 1 for c in signed]
    assert [found.get(c, c) for c in signed] == [signed[i] for i in components(unsigned)]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert collocations.collocations(none).count() == 0
    assert importance.resample(none, none).count() == 0
    assert ball_hashing.near_duplicates(none).count() == 0
