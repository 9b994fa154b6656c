"""Links documents whose word shingles overlap by a given share, and groups what is linked.

A document is the sorted set of its hashed five-word shingles; equal sets are
one class. Two sets that are similar enough share ``T`` shingles. Of each set
only so many of the rarest shingles are put into inverted lists that two
similar sets must meet in eight of these short lists, or in ``T`` if that is less. The lists are merged by
Spark; the long lists of frequent shingles are never read through. Instead, a
pair that met is probed by binary search, which stops being worth it and
rejects the pair unless ``T`` common shingles are found.

Many near copies meet in the same lists. They are first compared with a few
common centres, which connects them with one comparison each, and then with
more of them, which connects groups whose members are not all similar. A list whose
documents are all in one group is done and not read again. Only pairs that are
still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType
from pyspark.sql.window import Window

from tidemark.llm.components import connected
from tidemark.llm.line_dedup import sent_to_all
from tidemark.llm.text import list_items
from tidemark.sources.tables import work_path

SHINGLE = 5
_COUNTERS = 1 << 20  # shingle frequencies are counted by hash in so many counters
_PARTS = 1 << 8  # counters travel in so many parts, which compress better than single ones
_FREQUENT = 3  # a shingle is frequent if its counter holds more than so many times the mean
_CENTRES = 3
_MANY_CENTRES = 32  # with how many of a list its documents are compared before all that are still apart
_MEETINGS = 8  # in how many short lists two similar sets meet at least, unless they are smaller
_BLOCK = 1 << 20  # bytes of text that are hashed together
_STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd factor that tells places apart, of letters in a word and of words in a run

_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)  # a random number for each byte
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_LETTER[_WHITE] = 0


def _fold(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * _STEP + words[i : i + len(runs)]
    return runs.view(np.int64)


def _word_hashes(letters: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that begin at the given bytes, and the first word of each text."""
    white = _WHITE[letters]
    after_white = np.append(True, white[:-1])
    after_white[begins[begins < len(letters)]] = True
    first = np.flatnonzero(after_white & ~white) if len(letters) else begins[:0]
    if len(first):
        length = np.diff(first, append=len(letters))
        power = np.full(length.max(), _STEP)
        power[0] = 1
        place = np.arange(first[0], len(letters)) - np.repeat(first, length)
        sums = np.add.reduceat(_LETTER[letters[first[0] :]] * np.cumprod(power)[place], first - first[0])
        sums = (sums ^ (sums >> np.uint64(32))) * _STEP
        return sums ^ (sums >> np.uint64(29)), np.searchsorted(first, begins)
    return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of five words of each text. Only A-Z is lower-cased, and ASCII white space parts words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    letters = np.frombuffer(data or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + _BLOCK, "right")) - 1)
        words, bounds = _word_hashes(letters[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
        runs = _fold(words, SHINGLE)
        for begin, end in zip(bounds[:-1].tolist(), [*bounds[1:-1].tolist(), len(words)]):
            short = end - begin < SHINGLE
            found = np.sort(_fold(words[begin:end], end - begin)[: end - begin] if short else runs[begin : end - SHINGLE + 1])
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found
        i = j


@F.arrow_udf(ArrayType(LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    """The set of five-word shingles of each text. A shorter text is one shingle; one without words, or null, has none."""
    return pa.array(_sets(texts), pa.list_(pa.int64()))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counters of one partition's texts."""
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for members in _sets(batch.column(0)):
            np.add.at(counts, members % _COUNTERS, 1)
    yield pa.record_batch({"part": np.arange(_PARTS), "counts": pa.array(list(counts.reshape(_PARTS, -1)), pa.list_(pa.int64()))})


def _frequent_counters(documents: DataFrame, total: int) -> np.ndarray:
    """Which counters hold frequent shingles; at most a third of them can."""
    parts = documents.select("text").mapInArrow(_count_shingles, "part long, counts array<long>").repartition("part")
    counter = (F.col("part") * (_COUNTERS // _PARTS) + F.col("at")).alias("counter")
    counts = parts.select("part", F.posexplode("counts").alias("at", "n")).groupBy("part", "at").agg(F.sum("n").alias("n"))
    most = max(_FREQUENT * total / _COUNTERS, 30)
    found = counts.where(F.col("n") > most).select(counter).toPandas()
    frequent = np.zeros(_COUNTERS, bool)
    frequent[found.counter.to_numpy(int)] = True
    return np.packbits(frequent)


def _short_lists(frequent: np.ndarray, percent: int):
    """The size ``n`` of each text's set and its rarest shingles: as many as it may lose and still be similar, plus the meetings."""

    @F.arrow_udf("n int, rarest array<long>")
    def rarest(texts: pa.Array) -> pa.Array:
        is_frequent, sizes = np.unpackbits(frequent).astype(bool), []

        def pick(members: np.ndarray) -> np.ndarray:
            sizes.append(len(members))
            needed = -(-percent * len(members) // 100)
            order = np.argsort(is_frequent[members % _COUNTERS], kind="stable")
            return members[order[: len(members) - needed + _MEETINGS]]

        lists = pa.array(map(pick, _sets(texts)), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), lists], ["n", "rarest"])

    return rarest


def _similar(percent: int):
    """Whether two texts share enough shingles: those of the smaller set are searched in the larger."""

    def enough(a: np.ndarray, b: np.ndarray) -> bool:
        a, b = (a, b) if len(a) <= len(b) else (b, a)
        common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return 100 * common >= percent * (len(a) + len(b) - common)

    @F.arrow_udf(BooleanType())
    def probe(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(enough, _sets(left), _sets(right)), pa.bool_())

    return probe


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs of documents ``id, other`` that are similar, checked on their whole texts.

    Each text of ``id`` travels once to each ``other``, so pairs with a common ``other`` cost least.
    """
    pairs = pairs.checkpoint()
    texts = documents.where("text is not null").select("doc_id", "text")
    others = texts.join(sent_to_all(pairs.select(F.col("other").alias("doc_id")).distinct()), "doc_id", "left_semi")
    both = texts.toDF("id", "left").join(sent_to_all(pairs), "id").join(others.toDF("other", "right"), "other")
    return both.where(_similar(percent)("left", "right")).select(F.col("id").alias("a"), F.col("other").alias("b")).checkpoint()


def _apart(lists: DataFrame, percent: int, most: int | None = None) -> DataFrame:
    """Pairs of documents in different groups that may be similar, and how many lists they have ``met`` in.

    Two similar sets meet in a list of the few shingles that either may lose, and one more. Only
    these lists are joined, which leaves out most lists of frequent shingles. A pair's other lists are looked up.
    With ``most``, each document is compared with so many of a list, the same ones in similar lists.
    """
    first = lists.where(F.expr(f"at <= n - ({percent} * n + 99) div 100")).select("x", "id", "n", "at", "root")
    other = first.toDF("x", "other", "other_n", "other_at", "other_root")
    apart = F.col("root") < F.col("other_root")
    if most:
        place = F.row_number().over(Window.partitionBy("x").orderBy(F.xxhash64("other"), "other"))
        other, apart = other.withColumn("place", place).where(F.col("place") <= most).drop("place"), F.col("root") != F.col("other_root")
    # All that two sets share lies behind the place where they first meet.
    left = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    fits = apart & (left * (100 + percent) >= percent * (F.col("n") + F.col("other_n")))
    pairs = first.join(other, "x").where(fits).select("id", "n", "other", "other_n").distinct()
    sets = lists.groupBy("id").agg(F.collect_list("x").alias("set"))
    both = pairs.join(sets, "id").join(sets.toDF("other", "other_set"), "other")
    return both.select("id", "n", "other", "other_n", F.size(F.array_intersect("set", "other_set")).alias("met"))


def similar_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Groups documents by links between texts whose shingles overlap by ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    can be reached by links. Documents without words are linked with nothing. Rows
    that share an id are all returned, and those with words are in one group. Rows
    without an id are returned without a group and link nothing.
    """
    sets = documents.select("doc_id", shingles(F.col("text")).alias("set"))
    signature = F.struct(F.xxhash64("set").alias("hash"), F.hash("set").alias("more"), F.size("set").alias("n"))
    rows = sets.select("doc_id", signature.alias("signature")).checkpoint()
    filled = rows.where("signature.n > 0 and doc_id is not null")
    classes = filled.groupBy("signature").agg(F.min("doc_id").alias("id")).checkpoint()
    total = classes.agg(F.coalesce(F.sum("signature.n"), F.lit(0))).first()[0]
    ids = sent_to_all(classes.select(F.col("id").alias("doc_id")))
    firsts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")

    rarest = _short_lists(_frequent_counters(firsts, total), percent)
    one_each = firsts.select(F.col("doc_id").alias("id"), rarest("text").alias("set"))
    lists = one_each.select("id", "set.n", F.posexplode("set.rarest").alias("at", "x"))
    by_list = Window.partitionBy("x")

    links, root = None, "id"
    for centre in range(_CENTRES + 2):
        first = F.min(F.struct(F.xxhash64("id", F.lit(centre)), "id", F.col(root).alias("root"), "n")).over(by_list)
        split = lists.withColumns({"low": F.min(root).over(by_list), "high": F.max(root).over(by_list), "c": first}).where("low < high")
        path = work_path(documents.sparkSession, "shingle-lists")
        split.select("x", "id", "n", "at", F.col(root).alias("root"), F.col("c.id").alias("other"), F.col("c.root").alias("other_root"), F.col("c.n").alias("other_n")).write.parquet(path)
        lists = documents.sparkSession.read.parquet(path)
        if links is not None and lists.isEmpty():
            break
        if centre >= _CENTRES:
            met = _apart(lists, percent, _MANY_CENTRES if centre == _CENTRES else None)
        else:
            sized = 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")
            met = lists.where("root <> other_root").where(sized).groupBy("id", "n", "other", "other_n").agg(F.count("*").alias("met"))
        often = (F.col("met") >= _MEETINGS) | (100 * F.col("met") >= percent * F.greatest("n", "other_n"))
        found = _confirmed(met.where(often).select("id", "other").distinct(), documents, percent)
        links = found if links is None else links.union(found)
        roots = connected(links)
        groups = sent_to_all(roots.withColumnRenamed("node", "id"))
        lists = lists.select("x", "id", "n", "at").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
        root = "root"

    named = classes.join(roots, classes.id == roots.node, "left").select("signature", F.coalesce("root", "id").alias("component_id"))
    return rows.join(named, "signature", "left").select(
        "doc_id",
        F.col("signature.n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
