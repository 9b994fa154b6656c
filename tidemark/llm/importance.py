"""Draws the documents that look most like a target set, by importance resampling.

Words and word runs are counted in hashed buckets, in the documents and in the
target texts. A document's weight is the sum of its buckets' log ratios, read from
one array. A random number that depends only on the seed and the document's id is added,
so that taking the highest scores draws documents in proportion to their weight.

The scores are ranked by regular sampling. Every partition is sorted where it is,
and its rows at regular distances give splitters. Rows between two splitters go
to one place and are merged there, and the counts of all earlier segments turn a
place in a segment into an exact rank. Segments beyond the draw are never moved.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

BUCKETS = 10_000
_SAMPLES = 1 << 16  # rows that splitters are chosen from

# Lower-cases A-Z; all other ASCII but digits and lower-case letters separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _buckets(text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``longest`` words."""
    words = (text or b"").translate(_FOLD).split()
    runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all ``text`` values fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(_buckets(text.as_py(), longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used, "n": counts[used]})

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target to that in the source, rounded down."""
    ours, theirs = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(source.tolist(), target.tolist())])


def weigh(text: Column, gain: np.ndarray, longest: int = 1) -> Column:
    """Struct of ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(texts: pa.Array) -> pa.Array:
        found = [(n, len(buckets), int(gain[buckets].sum())) for n, buckets in (_buckets(t.as_py(), longest) for t in texts)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weights(text.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel number, rounded down, that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _key(score: int, doc_id: object) -> tuple:
    return -score, doc_id is not None, doc_id


def _splitters(rows: DataFrame, n_rows: int) -> list[tuple]:
    """Keys that cut the rows into segments of about equal size, some for each shuffle partition."""
    distance = max(1, n_rows // _SAMPLES)
    run = rows.sortWithinPartitions(F.desc("score"), "doc_id")
    place = F.monotonically_increasing_id() % (1 << 33) + F.pmod(F.hash(F.spark_partition_id()), F.lit(distance))
    sample = run.withColumn("place", place).where(F.col("place") % distance == 0).select("score", "doc_id")
    keys = sorted(_key(*row) for row in sample.collect())
    segments = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys[:: max(1, len(keys) // segments)][1:]


def rank_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Adds ``rank``: 1, 2, 3 and so on for the highest scores among the eligible rows, null for all others.

    So many are ranked as ``percent`` of the eligible rows, rounded down. Ties go to the
    smaller ``doc_id``, and rows without a score are not eligible. ``scored`` must be stored or checkpointed, since it is read several times.
    """
    eligible = eligible & F.col("score").isNotNull()
    n_rows = scored.where(eligible).count()
    drawn = percent * n_rows // 100
    splitters = _splitters(scored.where(eligible), n_rows)

    @F.arrow_udf(IntegerType())
    def segment(score: pa.Array, doc_id: pa.Array) -> pa.Array:
        keys = zip(score.to_pylist(), doc_id.to_pylist())
        return pa.array([None if s is None else bisect(splitters, _key(s, d)) for s, d in keys], pa.int32())

    placed = scored.withColumn("segment", F.when(eligible, segment("score", "doc_id"))).checkpoint()
    sizes = dict(placed.where("segment is not null").groupBy("segment").count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(len(splitters) + 1)), initial=0))
    reached = sum(n < drawn for n in before)  # segments from here on hold nothing that is drawn
    merged = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id")
    rank = F.row_number().over(merged) + F.get(F.lit(before), F.col("segment"))
    highest = placed.where(F.col("segment") < reached).withColumn("rank", rank)
    highest = highest.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = placed.where(F.coalesce(F.col("segment") >= reached, F.lit(True)))
    return highest.union(others.withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, by likeness to the target's ``text`` values.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    document; documents that are not drawn have no rank. Null and empty texts have
    no features and weight 0. Rows that share an id are ranked one after the other. Rows
    without an id share their random number and come first among ties. An empty
    target makes rare words count for more; an empty table gives an empty result.
    Other columns are ignored.
    """
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    weighed = documents.select("doc_id", weigh(F.col("text"), gain, longest).alias("found")).select("doc_id", "found.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    return rank_highest(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")
