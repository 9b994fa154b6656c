"""Cuts a corpus into shards of near equal bytes whose documents have similar metadata.

The shards are the leaves of a k-d tree over language, source and size. A part
of the corpus is halved by bytes along the dimension in which it is widest,
until each leaf holds its share. Equal texts take the same place in the tree, so
they share a shard unless the group of copies is larger than a shard.

Cuts are weighted medians. They are found from histograms of a sort key, which
Spark adds up where the rows are; the driver sees a fixed number of bins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DIMENSIONS = ("language", "source", "size_class")

# A sort key holds a coordinate, a hash of the text and a hash of the id: 16, 32 and 15 bits.
_KEY_BITS = 63
_ID_BITS = 15
_STEP = 9  # bits of a key that one histogram resolves


@dataclass
class Cut:
    """Documents whose key in ``dimension`` is below ``key`` go to ``below``, the rest to ``above``."""

    dimension: str
    key: int
    below: Cut | int
    above: Cut | int


def points(documents: DataFrame) -> DataFrame:
    """One row per document with its size in bytes and its sort key in each dimension."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    # Copies may come from several sources; all take the first one's place.
    places = rows.groupBy("text_hash").agg(F.min("lang").alias("lang"), F.min("source").alias("source"))
    tail = F.shiftleft(F.shiftrightunsigned("text_hash", 32), _ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))
    key = lambda coordinate: F.shiftleft(coordinate.cast("long"), 47) + tail
    code = lambda name: F.crc32(F.col(name).cast("binary")) % (1 << 16)
    return (
        rows.drop("lang", "source")
        .join(places, "text_hash")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            key(code("lang")).alias("language"),
            key(code("source")).alias("source"),
            key(F.floor(F.log2("size") * 1024)).alias("size_class"),
        )
    )


def _widest(rows: DataFrame, part: Column, whole: dict[str, float]) -> dict[int, str]:
    """For each part, the dimension in which it spans the largest share of the whole corpus."""
    span = lambda d: (F.shiftright(F.max(d), 47) - F.shiftright(F.min(d), 47)).alias(d)
    spans = rows.groupBy(part.alias("part")).agg(*[span(d) for d in DIMENSIONS]).where("part is not null").collect()
    return {r["part"]: max(DIMENSIONS, key=lambda d: r[d] / max(whole[d], 1)) for r in spans}


def _medians(rows: DataFrame, wanted: dict[int, tuple[str, float, float]], part: Column, tolerance: float, shard_bytes: float) -> dict[int, int]:
    """For each part, the key below which about the wanted bytes lie.

    ``wanted`` has the dimension, the bytes below the cut and the bytes of the whole
    part. Each pass looks only into the bin that holds the median, and stops once
    that bin is lighter than ``tolerance`` of the part. Copies of one text are
    only cut apart if together they have more than ``shard_bytes``.
    """
    cuts, open_parts = {}, {p: (0, 0.0) for p in wanted}  # lower end of the bin, and bytes below it
    shift = _KEY_BITS
    while open_parts:
        width, shift = shift, max(shift - _STEP, _ID_BITS if shift > _ID_BITS else 0)
        key = F.coalesce(*[F.when(part == p, F.col(wanted[p][0])) for p in open_parts])
        low = F.coalesce(*[F.when(part == p, F.lit(low)) for p, (low, _) in open_parts.items()])
        inside = rows.select(part.alias("part"), "size", key.alias("key"), low.alias("low")).where(
            F.shiftright("key", width) == F.shiftright("low", width) if width < _KEY_BITS else F.col("key").isNotNull()
        )
        bins = inside.groupBy("part", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
        by_part: dict[int, list] = {p: [] for p in open_parts}
        for r in bins.collect():
            by_part[r["part"]].append((r["bin"], r["bytes"]))
        for p, (_, below) in list(open_parts.items()):
            _, aim, total = wanted[p]
            for number, weight in sorted(by_part[p]):
                if below + weight >= aim:
                    break
                below += weight
            if weight <= tolerance * total or shift == 0 or (shift == _ID_BITS and weight <= shard_bytes):
                nearer = aim - below > below + weight - aim
                cuts[p] = (number + nearer) << shift
                del open_parts[p]
            else:
                open_parts[p] = (number << shift, below)
    return cuts


def _leaf(tree: Cut | int) -> Column:
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(F.col(tree.dimension) < tree.key, _leaf(tree.below)).otherwise(_leaf(tree.above))


def grow_tree(rows: DataFrame, target_bytes: int | None = None, shards: int | None = None, tolerance: float = 0.002) -> Cut | int:
    """The tree over the rows of ``points`` for a number of shards, or for leaves of about ``target_bytes``."""
    span = lambda d: (F.shiftright(F.max(d), 47) - F.shiftright(F.min(d), 47)).alias(d)
    whole = rows.agg(F.sum("size").alias("bytes"), *[span(d) for d in DIMENSIONS]).first().asDict()
    total = whole.pop("bytes")
    leaves = shards or max(1, round((total or 0) / target_bytes))
    if not total:
        return 0
    # Parts are named by their first leaf; each entry has the part's leaves and bytes.
    parts, cut_at = {0: (leaves, total)}, {}
    while any(n > 1 for n, _ in parts.values()):
        part = _leaf(_assemble(0, leaves, cut_at))
        large = {p: x for p, x in parts.items() if x[0] > 1}
        part = F.when(part.isin(*large), part)
        widest = _widest(rows, part, whole)
        wanted = {p: (widest[p], b * (n // 2) / n, b) for p, (n, b) in large.items() if p in widest}
        cuts = _medians(rows, wanted, part, tolerance, total / leaves)
        for p, (n, b) in large.items():
            # A part without rows keeps its leaves, all but the first of them empty.
            cut_at[p, n] = (widest.get(p, DIMENSIONS[0]), cuts.get(p, 1 << 62))
            parts[p] = (n // 2, b)
            parts[p + n // 2] = (n - n // 2, b)
        sizes = rows.groupBy(_leaf(_assemble(0, leaves, cut_at)).alias("part")).agg(F.sum("size").alias("bytes")).collect()
        sizes = {r["part"]: r["bytes"] for r in sizes}
        parts = {p: (n, sizes.get(p, 0)) for p, (n, _) in parts.items()}
    return _assemble(0, leaves, cut_at)


def _assemble(first: int, leaves: int, cut_at: dict) -> Cut | int:
    if (first, leaves) not in cut_at:
        return first
    dimension, key = cut_at[first, leaves]
    half = leaves // 2
    return Cut(dimension, key, _assemble(first, half, cut_at), _assemble(first + half, leaves - half, cut_at))


def shard(
    documents: DataFrame, target_bytes: int | None = None, shards: int | None = None, rows_per_run: int = 10_000
) -> DataFrame:
    """Assigns every document a ``shard`` and a ``slot`` in it, gapless from 0.

    Give either the number of shards or the bytes that a shard should hold. A text
    counts with its UTF-8 bytes plus one; null counts as empty. Null languages and
    sources form places of their own. With fewer documents than shards some shards
    stay empty. Slots are numbered in runs of about ``rows_per_run`` documents, so
    no task sorts a whole shard.
    """
    rows = points(documents).checkpoint()
    tree = grow_tree(rows, target_bytes, shards)
    placed = rows.select("doc_id", "size", "text_crc32", _leaf(tree).alias("shard"))
    runs = max(1, rows.count() // rows_per_run)
    placed = placed.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("inside", inside).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot")
    )
