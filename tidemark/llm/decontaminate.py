"""Finds benchmark passages inside documents.

Every run of ``window`` consecutive words of a benchmark item is searched as a
set of word shingles. A document that contains the run contains all of its
shingles, so the rarest one is a sufficient prefix: only positions that carry
it are looked at. Its place in the run fixes where the run must start; runs
that would begin before or end after the document are skipped, and the rest
are compared word by word.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import NOT_WORD, split_words


def item_windows(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Distinct word runs (``run``) with the ids of the items that hold them (``items``).

    An item with fewer words than the window is one run. Items without words or
    without an id have none.
    """
    words = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), split_words(F.col("text"), NOT_WORD).alias("w")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    runs = words.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("run"))
    return runs.groupBy("run").agg(F.collect_set("item").alias("items"))


def _shingle(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), start + i) for i in range(length)])


def _run_shingles(runs: DataFrame, length: int) -> DataFrame:
    """Every shingle of every run with its offset in the run."""
    offsets = F.sequence(F.lit(0), F.size("run") - length)
    return runs.select("run", "items", F.explode(offsets).alias("offset")).withColumn(
        "shingle", _shingle("run", F.col("offset"), length)
    )


def _positions(documents: DataFrame) -> DataFrame:
    """One row per word position, and one past the last word that stands for the document itself."""
    return documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), split_words(F.col("text"), NOT_WORD).alias("w")
    ).select("doc_id", "text_hash", "w", F.size("w").alias("n_words"), F.explode(F.sequence(F.lit(0), F.size("w"))).alias("at"))


def _occurrences(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Occurrences of runs, each found through its rarest shingle of ``length`` words, plus a row per document.

    ``runs`` must be small enough to send to every task.
    """
    shingles = _run_shingles(runs, length)
    at = _positions(documents).withColumn("shingle", _shingle("w", F.col("at"), length))
    seen = (
        at.where(F.col("at") + length <= F.col("n_words"))
        .join(F.broadcast(shingles.select("shingle").distinct()), "shingle", "left_semi")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    rarest = (
        shingles.join(seen, "shingle")
        .groupBy("run")
        .agg(F.min(F.struct("frequency", "offset", "shingle", "items")).alias("best"))
        .select("run", "best.offset", "best.shingle", "best.items")
    )
    start = F.col("at") - F.col("offset")
    same = (
        (at.shingle == rarest.shingle)
        & (start >= 0)
        & (start + F.size("run") <= F.col("n_words"))
        & (F.slice("w", start + 1, F.size("run")) == F.col("run"))
    )
    return (
        at.join(F.broadcast(rarest), same, "left")
        .where(F.col("run").isNotNull() | (F.col("at") == F.col("n_words")))
        .select("doc_id", "text_hash", "n_words", start.alias("start"), (start + F.size("run")).alias("end"), "items")
    )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle: int = 5,
    share: int = 20,
    block_runs: int = 200_000,
) -> DataFrame:
    """How much of each document lies inside benchmark passages.

    Returns one row per distinct (doc_id, text) with ``n_words``, ``n_hit`` (words
    inside any occurring run), ``n_items`` and ``items`` (the items with occurring
    runs, sorted), and ``contaminated``: at least one word in ``share`` is hit.
    ``text_hash`` tells apart texts that share an id.

    Null and empty texts have no words and are clean. An empty benchmark hits
    nothing. Other columns of either table are ignored. Benchmarks of more than
    ``block_runs`` runs are searched block by block, so what each task is sent
    stays bounded.
    """
    runs = item_windows(benchmark, window).withColumn("length", F.least(F.size("run"), F.lit(shingle)))
    found = None
    for row in runs.groupBy("length").count().orderBy("length").collect() or [{"length": shingle, "count": 0}]:
        blocks = ceil(row["count"] / block_runs) or 1
        for block in range(blocks):
            part = runs.where((F.col("length") == row["length"]) & (F.pmod(F.hash("run"), F.lit(blocks)) == block))
            part = _occurrences(documents, part.drop("length"), row["length"])
            found = part if found is None else found.unionByName(part)

    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest(F.col("start"), F.coalesce(covered, F.lit(0)))
    hits = (
        found.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum("fresh"), F.lit(0)).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))).alias("contaminated"),
        "items",
        "text_hash",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash")
    same = documents.doc_id.eqNullSafe(bad.bad_id) & (F.xxhash64(documents.text) == bad.text_hash)
    return documents.join(bad, same, "left_anti")
