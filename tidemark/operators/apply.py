"""Applying an ordered change log to a replica table, set-based.

The result equals applying the events one at a time in ``seq`` order per key:

* INSERT or UPDATE on an absent key inserts it (every policy).
* On a present key an UPDATE replaces the row only when its ordering value is
  strictly greater than the stored one (ties keep the stored row). An INSERT
  does the same under ``last_write_wins``, is skipped under ``skip`` and fails
  under ``error``; a failed event changes nothing.
* DELETE removes a present key whatever its version; on an absent key it
  does nothing.
* A written row takes every member its image carries, explicit nulls
  included; members it lacks keep the stored value. The key never changes.

Set-based form. Within a key, a DELETE ends a *segment*; the first row of a
segment finds the key absent. The stored row is the first row of segment 0.
An upsert is *eligible* when it is first, an UPDATE, or the policy is
``last_write_wins``; the stored ordering value ``e`` seen by a row is the
maximum over the eligible rows before it in its segment, because a row that
is eligible but not applied never exceeds that maximum. The final row is the
per-column last carried value among applied rows of the key's last segment.

Skew. A hot key may hold a large share of all events, so no step puts a whole
key into one task. Events are cut into chunks of ``chunk_rows`` consecutive
``seq`` values per key; the running counts and maxima are computed inside each
(key, chunk) and stitched together with a small scan over one summary row per
chunk (a two-level prefix scan). The final merge is a partial aggregation per
key and one equi-join with the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.model import POLICIES, TableSpec

# Default chunk length in ``seq`` units; a chunk is the unit of work for a hot key.
DEFAULT_CHUNK_ROWS = 1 << 20

Ordering = str | Callable[[Callable[[str], Column]], Column]


def check_policy(policy: str) -> str:
    if policy not in POLICIES:
        raise ValueError(f"unknown conflict policy {policy!r}; expected one of {', '.join(POLICIES)}")
    return policy


def _order_value(ordering: Ordering, col: Callable[[str], Column], v: Column, first: Column) -> Column:
    """The value an upsert is compared by, for events (``col`` reads image values)."""
    if ordering == "version":
        return F.when(first & (v == 0), F.lit(1).cast("long")).otherwise(v)
    if ordering == "timestamp":
        return F.when(F.col("p_updated_at"), F.col("a_updated_at"))
    if callable(ordering):
        return ordering(col)
    raise ValueError(f"unknown ordering {ordering!r}")


def _stored_order_value(ordering: Ordering, col: Callable[[str], Column]) -> Column:
    if ordering == "version":
        return F.coalesce(col("version"), F.lit(0).cast("long"))
    if ordering == "timestamp":
        return col("updated_at")
    return ordering(col)


@dataclass
class Applied:
    """Outcome of one apply: the final table and one decision per event."""

    table: DataFrame
    decisions: DataFrame
    spec: TableSpec
    frame: DataFrame | None = None


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    policy: str = "last_write_wins",
    ordering: Ordering = "version",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> Applied:
    """Apply ``changes`` (see ``consume.table_changes``) to ``target`` under ``policy``.

    ``ordering`` is ``"version"``, ``"timestamp"`` (the image's ``updated_at``)
    or a function that builds an orderable column from a column getter; the
    getter reads image values for events and stored values for the table.
    An applied event writes its version even when the image lacks the member.

    A caller that reads both the table and the decisions can pass ``store``. It receives the
    decided events, writes them and returns what it wrote, so that they are decided once.
    """
    check_policy(policy)
    key = list(spec.key)
    vals = spec.value_columns
    order_cols = ["seq", "tie"]
    ev = (
        changes.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_rows)).cast("long"))
        .withColumn("is_del", F.col("operation") == "DELETE")
        .withColumn("_d", F.col("is_del").cast("int"))
    )

    # Pass 1, inside each (key, chunk): deletes before the row, and whether the row before it deleted.
    w_chunk = Window.partitionBy(*key, "chunk").orderBy(*order_cols)
    ev = ev.withColumn(
        "del_before_local",
        F.coalesce(F.sum("_d").over(w_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("prev_del_local", F.lag("is_del").over(w_chunk))

    # Stored state of touched keys: present flag and the ordering value of the stored row.
    stored = target.select(
        *key,
        F.lit(True).alias("stored_present"),
        F.struct(
            _stored_order_value(ordering, F.col).alias("o"),
            F.lit(1).cast("long").alias("rank"),
            F.col("version").alias("ver"),
        ).alias("stored_e"),
    )

    s1 = ev.groupBy(*key, "chunk").agg(
        F.sum("_d").alias("n_del"),
        F.max_by("is_del", F.struct(*order_cols)).alias("last_del"),
    )
    w_key = Window.partitionBy(*key).orderBy("chunk")
    s1 = (
        s1.join(stored, key, "left")
        .withColumn(
            "carry_del",
            F.coalesce(F.sum("n_del").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("total_del", F.sum("n_del").over(Window.partitionBy(*key)))
        .withColumn("is_first_chunk", F.row_number().over(w_key) == 1)
        .withColumn(
            "carry_prev_del",
            F.when(
                F.col("is_first_chunk"), F.when(F.col("stored_present"), F.lit(False))
            ).otherwise(F.lag("last_del").over(w_key)),
        )
        .withColumn("seg_end", F.col("carry_del") + F.col("n_del"))
    )

    ev = ev.join(
        s1.select(*key, "chunk", "carry_del", "total_del", "carry_prev_del", "seg_end", "stored_present",
                  "stored_e"),
        [*key, "chunk"],
    )
    prev_del = F.when(F.col("prev_del_local").isNull(), F.col("carry_prev_del")).otherwise(
        F.col("prev_del_local")
    )
    ev = (
        ev.withColumn("seg", F.col("carry_del") + F.col("del_before_local"))
        .withColumn("first", prev_del.isNull() | F.coalesce(prev_del, F.lit(False)))
        .withColumn(
            "eligible",
            ~F.col("is_del")
            & (
                F.col("first")
                | (F.col("operation") == "UPDATE")
                | F.lit(policy == "last_write_wins")
            ),
        )
    )
    ev = ev.withColumn(
        "o",
        _order_value(ordering, lambda c: F.col(f"a_{c}"), F.col("v"), F.col("first") & ~F.col("is_del")),
    )
    ev = ev.withColumn(
        "written_version", F.when(F.col("first") & (F.col("v") == 0), F.lit(1).cast("long")).otherwise(F.col("v"))
    )
    ekey = F.struct(F.col("o").alias("o"), (-F.col("seq")).alias("rank"), F.col("written_version").alias("ver"))
    ev = ev.withColumn("_ekey", F.when(F.col("eligible"), ekey))

    # Pass 2: running maximum inside (key, chunk, segment), then across chunks of one segment.
    w_seg = Window.partitionBy(*key, "chunk", "seg").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ev = ev.withColumn("e_local", F.max("_ekey").over(w_seg))
    # The stored state rode along from the first summary, so the stored table is read once here.
    s2 = ev.groupBy(*key, "chunk").agg(
        F.max(F.when(F.col("seg") == F.col("seg_end"), F.col("_ekey"))).alias("tail"),
        F.first("seg_end").alias("seg_end"),
        F.first("carry_del").alias("carry_del"),
        F.first("stored_present").alias("stored_present"),
        F.first("stored_e").alias("stored_e"),
    )
    run = F.max("tail").over(
        Window.partitionBy(*key, "seg_end").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    )
    s2 = s2.withColumn("_run", run).withColumn(
        "carry_e",
        F.greatest(
            F.lag("_run").over(Window.partitionBy(*key).orderBy("chunk")),
            F.when((F.col("carry_del") == 0) & F.col("stored_present"), F.col("stored_e")),
        ),
    )
    ev = ev.join(s2.select(*key, "chunk", "carry_e"), [*key, "chunk"])
    e = F.greatest(F.col("e_local"), F.when(F.col("seg") == F.col("carry_del"), F.col("carry_e")))
    ev = ev.withColumn("e", e)
    wins = F.col("o").isNotNull() & (F.col("e.o").isNull() | (F.col("o") > F.col("e.o")))
    ev = ev.withColumn("applied", ~F.col("is_del") & (F.col("first") | (F.col("eligible") & wins)))
    outcome = (
        F.when(F.col("is_del") & F.col("first"), "noop")
        .when(F.col("is_del"), "deleted")
        .when(F.col("first"), "inserted")
        .when(F.col("applied"), "updated")
        .when(F.lit(policy == "error"), "failed")
        .otherwise("skipped")
    )
    ev = ev.withColumn("outcome", outcome).withColumn(
        "existing_version", F.when(~F.col("first"), F.col("e.ver"))
    ).withColumn("existing_order", F.when(~F.col("first"), F.col("e.o")))
    ev = ev.withColumn("written_version", F.when(F.col("applied"), F.col("written_version")))
    if store:
        ev = store(ev.drop("_d", "_ekey", "o", "e", "e_local", "carry_e", "stored_e"))

    decisions = ev.select(
        *key, "seq", "tie", "event_id", "operation", F.col("v").alias("incoming_version"),
        "existing_version", "outcome", "seg", "first", "applied",
        *[c for c in ("site",) if c in changes.columns],
    )

    # Final state: per column, the last carried value among applied rows of the last segment.
    last = F.col("applied") & (F.col("seg") == F.col("total_del"))
    pos = F.struct(*order_cols)
    aggs = [F.max("total_del").alias("_total_del"), F.count_if(last).alias("_live")]
    for c in vals:
        if c == "version":
            # Without a version of its own, a row that replaces another by time keeps the stored one.
            carried = last & (F.col("first") | (F.col("v") != 0)) if ordering == "timestamp" else last
            value = F.col("written_version")
        else:
            carried = last & F.col(f"p_{c}")
            value = F.col(f"a_{c}")
        aggs.append(F.max_by(F.struct(value.alias("v")), F.when(carried, pos)).alias(f"_n_{c}"))
    patch = ev.groupBy(*key).agg(*aggs)

    t = target.withColumn("_present", F.lit(True)).alias("t")
    p = patch.alias("p")
    joined = t.join(p, key, "full_outer")
    untouched = F.col("p._total_del").isNull()
    stored_lives = (F.col("p._total_del") == 0) & F.col("t._present").isNotNull()
    keep = untouched | (F.col("p._live") > 0) | stored_lives
    merged = []
    for name in spec.column_names:
        if name in key:
            merged.append(F.col(name))
            continue
        new = F.col(f"p._n_{name}")
        merged.append(
            F.when(new.isNotNull(), new.getField("v"))
            .when(F.coalesce(F.col("p._total_del"), F.lit(0)) == 0, F.col(f"t.{name}"))
            .cast(spec.type_of(name))
            .alias(name)
        )
    table = joined.filter(keep).select(*merged)
    return Applied(table=table, decisions=decisions, spec=spec, frame=ev)


def keep_operations(changes: DataFrame, operations: tuple[str, ...]) -> DataFrame:
    """Only the events of the given operations; the rest are ignored."""
    return changes.filter(F.col("operation").isin(*operations))
