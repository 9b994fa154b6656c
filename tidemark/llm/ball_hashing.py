"""Groups documents whose SimHash fingerprints differ in at most three of 64 bits.

The search meets in the middle. If two fingerprints differ in two bits, each
reaches a common code by changing one bit. So every fingerprint is sent to all
65 codes of that ball, and whatever meets at a code is near. The third bit is half
a step too far for both sides. It is found in two moves: fingerprints that are
still in different groups, and meet once a quarter of the bits is erased, are
sent out again, those with an odd number of set bits with two changes and the
others with one.

What meets at a code is linked to one centre, never in pairs, and no code can
receive more than 2,080 different fingerprints. A group of copies shares one fingerprint, so it is
searched once, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import connected
from tidemark.llm.text import WHITE_SPACE, let, list_items, split_words

SHINGLE = 3
_BITS = range(64)
_QUARTERS = [range(start, start + 16) for start in range(0, 64, 16)]

# Each byte with its eight bits as eight counters of a byte each.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes."""
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)  # a counter holds 255 at most
    total = counts.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def _add_majority(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [_majority(hashes) if len(hashes) else 0 for hashes in list_items(batch.column("hashes"))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(codes, pa.int64())], ["doc_id", "code"])


def _shingle_hashes(words: Column) -> Column:
    run = lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + k) for k in range(SHINGLE)]))
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), run)
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(whole)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``code``, the 64-bit SimHash of the text's three-word shingles, each as often as it occurs.

    A shorter text is one shingle. One without words, or null, has code zero.
    """
    hashed = documents.select("doc_id", let(split_words(F.col("text"), WHITE_SPACE), _shingle_hashes).alias("hashes"))
    return hashed.mapInArrow(_add_majority, f"doc_id {hashed.schema['doc_id'].dataType.simpleString()}, code long")


def _masks(bits: Iterable[int], changes: int) -> list[int]:
    """All choices of so many bits, as signed numbers of 64 bits."""
    masks = (sum(1 << bit for bit in chosen) for chosen in combinations(bits, changes))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _sent(codes: DataFrame, masks: list[int]) -> DataFrame:
    """Each code with all places that it reaches by changing the bits of a mask."""
    reached = codes.select("*", F.explode(F.lit(masks)).alias("change"))
    return reached.withColumn("place", F.col("code").bitwiseXOR(F.col("change"))).drop("change")


def _linked_within_two(codes: DataFrame) -> DataFrame:
    met = _sent(codes, [0, *_masks(_BITS, 1)]).withColumn("centre", F.min("code").over(Window.partitionBy("place")))
    return met.where("code <> centre").select(F.col("code").alias("a"), F.col("centre").alias("b")).distinct()


def _with_near_groups(grouped: DataFrame) -> DataFrame:
    """Codes that come within two changes of another group's code once some quarter of the bits is erased."""
    sent = None
    for quarter in _QUARTERS:
        rest = [bit for bit in _BITS if bit not in quarter]
        kept = ~sum(1 << bit for bit in quarter) & ((1 << 64) - 1)
        part = _sent(grouped, [0, *_masks(rest, 1)])
        part = part.withColumn("place", F.col("place").bitwiseAND(F.lit(kept - (kept >> 63 << 64))))
        sent = part if sent is None else sent.union(part)
    place = Window.partitionBy("place")
    met = sent.withColumns({"low": F.min("root").over(place), "high": F.max("root").over(place)})
    return met.where("low < high").select("code").distinct()


def _linked_at_three(codes: DataFrame) -> DataFrame:
    """Links between codes with an even and an odd number of set bits: every pair that meets differs in three bits or one."""
    is_odd = F.bit_count("code") % 2 == 1
    near = _sent(codes.where(~is_odd), _masks(_BITS, 1)).withColumn("even", F.col("code"))
    far = _sent(codes.where(is_odd), _masks(_BITS, 2)).withColumn("even", F.lit(None).cast("long"))
    met = near.union(far).withColumn("centre", F.min("even").over(Window.partitionBy("place")))
    return met.where("code <> centre").select(F.col("code").alias("a"), F.col("centre").alias("b")).distinct()


def near_codes(codes: DataFrame) -> DataFrame:
    """Groups different 64-bit numbers ``code`` by links between those that differ in at most three bits.

    Returns ``code`` and ``root``, the smallest code that can be reached. Codes without links have no row.
    """
    links = _linked_within_two(codes).checkpoint()
    roots = connected(links).toDF("code", "root")
    grouped = codes.join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("root"))
    apart = _with_near_groups(grouped).checkpoint()
    return connected(links.union(_linked_at_three(apart))).toDF("code", "root")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups documents by links between fingerprints that differ in at most three bits.

    Returns ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``, the smallest id that can be reached by links. Null and empty
    texts have fingerprint zero and are linked like any other. Every row is returned,
    also those that share an id or have none; a group without any id has none either.
    An empty table gives an empty result, and other columns are ignored.
    """
    rows = fingerprints(documents).checkpoint()
    classes = rows.groupBy("code").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = near_codes(classes.select("code"))
    placed = classes.join(roots, "code", "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rows.join(placed.join(lowest, "root").select("code", "component_id"), "code")
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
