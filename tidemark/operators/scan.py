"""Running values along each key's ordered rows, without holding a key in one task.

A window partitioned by key alone puts every row of a hot key into one task.
Here rows are cut into chunks of ``chunk_rows`` consecutive order values per
key: each running value is computed inside its (key, chunk), one summary row
per chunk carries it across chunks, and the carry is joined back. Two kinds of
running value are supported, both associative: the last non-null value of a
column, and a running sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """``name`` := last non-null (``kind="last"``) or sum (``kind="sum"``) of ``column``.

    ``inclusive`` takes the current row into account; otherwise only the rows before it.
    """

    name: str
    kind: str
    column: str
    inclusive: bool = False


def chunked_scan(
    df: DataFrame, key: list[str], order: str, specs: list[Running], chunk_rows: int, ties: tuple[str, ...] = ()
) -> DataFrame:
    """Adds one column per spec, computed along ``order`` within each key; ``ties`` order rows of equal ``order``."""
    chunk = "_chunk"
    d = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_rows)).cast("long"))
    w = Window.partitionBy(*key, chunk).orderBy(order, *ties)
    for s in specs:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        if s.kind == "last":
            local = F.last(s.column, ignorenulls=True).over(frame)
        elif s.kind == "sum":
            local = F.sum(s.column).over(frame)
        else:
            raise ValueError(f"unknown running kind {s.kind!r}")
        d = d.withColumn(f"_local_{s.name}", local)

    aggs: list[Column] = []
    for s in specs:
        if s.kind == "last":
            pos = F.when(F.col(s.column).isNotNull(), F.struct(order, *ties))
            aggs.append(F.max_by(F.col(s.column), pos).alias(f"_chunk_{s.name}"))
        else:
            aggs.append(F.sum(s.column).alias(f"_chunk_{s.name}"))
    summary = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_rows)).cast("long")).groupBy(
        *key, chunk).agg(*aggs)
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *key, chunk,
        *[
            (F.last(f"_chunk_{s.name}", ignorenulls=True) if s.kind == "last" else F.sum(f"_chunk_{s.name}"))
            .over(before).alias(f"_carry_{s.name}")
            for s in specs
        ],
    )
    d = d.join(carry, [*key, chunk])
    for s in specs:
        if s.kind == "last":
            value = F.coalesce(F.col(f"_local_{s.name}"), F.col(f"_carry_{s.name}"))
        else:
            value = F.coalesce(F.col(f"_local_{s.name}"), F.lit(0)) + F.coalesce(F.col(f"_carry_{s.name}"), F.lit(0))
        d = d.withColumn(s.name, value).drop(f"_local_{s.name}", f"_carry_{s.name}")
    return d.drop(chunk)
