"""Change capture: turning writes, snapshots and polls into outbox rows.

The outbox payload has three shapes: the new row for INSERT, ``{"after": row,
"before": row}`` for UPDATE and the old row for DELETE. Row images are JSON
objects that write nulls out and times as UTC with microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.model import REPLICATION_COLUMNS, REPLICATOR_WRITER, TableSpec

IMAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": IMAGE_TIME_FORMAT}


def row_image(columns: list[str], source: str | None = None) -> Column:
    """A row as JSON text with every member written out, nulls included."""
    fields = [F.col(f"{source}.{c}" if source else c).alias(c) for c in columns]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def payload(operation: Column, before: Column, after: Column) -> Column:
    """The outbox ``record_data`` for a change, from JSON images of the old and new row."""
    update = F.concat(F.lit('{"after": '), after, F.lit(', "before": '), before, F.lit("}"))
    return F.when(operation == "INSERT", after).when(operation == "DELETE", before).otherwise(update)


def prepare_table(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Add missing replication columns and fill null versions (1) and times (``now``).

    ``updated_by`` is added as null when missing and otherwise kept. Running it
    on its own output changes nothing.
    """
    for name, type_ in REPLICATION_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(type_))
    return df.withColumns(
        {
            "version": F.coalesce(F.col("version").cast("long"), F.lit(1).cast("long")),
            "updated_at": F.coalesce(F.col("updated_at").cast("timestamp"), F.lit(now)),
        }
    )


def suppress_replicated_writes(
    writes: DataFrame, writer: str = REPLICATOR_WRITER, captured_tables: tuple[str, ...] = ("users",)
) -> DataFrame:
    """Drop writes made by the replication consumer and writes to tables with capture off.

    The writer name compares as exact text; a null writer is captured.
    """
    table = F.col("table_name") if "table_name" in writes.columns else F.lit("users")
    return writes.filter(~F.col("writer").eqNullSafe(F.lit(writer)) & table.isin(*captured_tables))


def stamp_writes(writes: DataFrame, base: DataFrame, spec: TableSpec, chunk_rows: int = 1 << 20) -> DataFrame:
    """Each write with its effect on the table when applied in ``write_id`` order.

    INSERT of an absent key adds the row with the supplied version and time,
    else 1 and ``written_at``; UPDATE of a present key sets the written values,
    version + 1 (null counts as 0) and ``written_at``, except that the
    replication consumer keeps the version and time it supplies; DELETE removes
    a present key. A write on the wrong presence changes nothing, and one with a null key gives no row.

    Adds ``effective``, ``before`` (row before, a struct) and ``after`` (row after).

    What a row was before a write follows from a few facts about the writes before it: whether the last INSERT or
    DELETE left it present, the last version that was set rather than raised, how many updates raised it since, and the last
    values written. They are found inside chunks of ``chunk_rows`` ids, and one summary
    per chunk carries them on, so a busy key is spread over many tasks. Only the first INSERT of a chunk is open: it
    counts if the chunk began without the row.
    """
    key, op = list(spec.key), F.col("operation")
    business = [c for c in spec.value_columns if c not in dict(REPLICATION_COLUMNS)]
    stored = base.select(
        F.lit(-1).cast("long").alias("write_id"), F.lit("BASE").alias("operation"), F.lit(None).cast("string").alias("writer"),
        F.lit(None).cast("timestamp").alias("written_at"), *key, *business, "version", "updated_at",
    )
    u = writes.select(*stored.columns).unionByName(stored).withColumn("chunk", F.floor(F.col("write_id") / F.lit(chunk_rows)))
    by_replicator = F.col("writer").eqNullSafe(F.lit(REPLICATOR_WRITER))
    supplied = (op == "UPDATE") & by_replicator & F.col("version").isNotNull()
    first_version = F.when(op == "INSERT", F.coalesce("version", F.lit(1).cast("long"))).otherwise(F.col("version"))
    keeps_time = (op == "BASE") | (((op == "INSERT") | by_replicator) & F.col("updated_at").isNotNull())
    time = F.when(keeps_time, F.col("updated_at")).otherwise(F.col("written_at"))

    chunk = Window.partitionBy(*key, "chunk").orderBy("write_id").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumns({
        "time": time,
        "marker": F.when(op.isin("INSERT", "BASE"), True).when(op == "DELETE", False),
        "raised": ((op == "UPDATE") & ~supplied).cast("long"),
    })
    u = u.withColumns({"known": F.last("marker", True).over(chunk), "raises": F.coalesce(F.sum("raised").over(chunk), F.lit(0))})
    is_open = (op == "INSERT") & F.col("known").isNull()
    is_added = (op == "BASE") | ((op == "INSERT") & ~F.col("known"))
    version = F.struct("write_id", first_version.alias("value"), "raises")
    values = F.struct("write_id", *business, F.col("time").alias("updated_at"))
    facts = {
        "version_set": F.when(is_added | supplied, version),
        "open_version": F.when(is_open, version),
        "values_set": F.when(is_added | (op == "UPDATE"), values),
        "open_values": F.when(is_open, values),
    }
    u = u.withColumns(facts)

    def later(kind: str, absent: Column, carried: Column | None = None) -> Column:
        """The latest of what was set, the open INSERT if it counts, and what earlier chunks carry on."""
        found = [F.col(f"{kind}_set"), F.when(absent, F.col(f"open_{kind}"))]
        return F.greatest(*found, *([] if carried is None else [carried]))

    ends = u.groupBy(*key, "chunk").agg(
        F.max_by("marker", F.when(F.col("marker").isNotNull(), F.col("write_id"))).alias("marker"),
        F.sum("raised").alias("raised"), *[F.max(name).alias(name) for name in facts],
    )
    earlier = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({
        "began_present": F.coalesce(F.last("marker", True).over(earlier), F.lit(False)),
        "raises_before": F.coalesce(F.sum("raised").over(earlier), F.lit(0)),
    })
    shifted = lambda v: F.when(v.isNotNull(), v.withField("raises", v["raises"] + F.col("raises_before")))
    ends = ends.withColumns({"last_version": shifted(later("version", ~F.col("began_present"))), "last_values": later("values", ~F.col("began_present"))})
    carried = ends.select(
        *key, "chunk", "began_present", "raises_before",
        F.last("last_version", True).over(earlier).alias("carried_version"), F.last("last_values", True).over(earlier).alias("carried_values"),
    )

    before = u.withColumns({name: F.last(name, True).over(chunk) for name in facts}).join(carried, [*key, "chunk"])
    before = before.withColumns({"version_set": shifted(F.col("version_set")), "open_version": shifted(F.col("open_version"))})
    absent = ~F.col("began_present")
    before = before.withColumns({
        "present": F.coalesce("known", "began_present"),
        "start": later("version", absent, F.col("carried_version")),
        "row": later("values", absent, F.col("carried_values")),
    })
    since = F.col("raises") + F.col("raises_before") - F.col("start.raises")
    old_version = F.when(since == 0, F.col("start.value")).otherwise(F.coalesce("start.value", F.lit(0).cast("long")) + since)
    new_version = F.when((op == "INSERT") | supplied, first_version).otherwise(F.coalesce(old_version, F.lit(0).cast("long")) + 1)
    effective = F.when(op == "INSERT", ~F.col("present")).otherwise(F.col("present"))
    old = F.struct(*key, *[F.col(f"row.{c}").alias(c) for c in business], old_version.alias("version"), F.col("row.updated_at").alias("updated_at"))
    new = F.struct(*key, *business, new_version.alias("version"), F.col("time").alias("updated_at"))
    return before.where(op != "BASE").select(
        *stored.columns,
        effective.alias("effective"),
        F.when(effective & (op != "INSERT"), old).alias("before"),
        F.when(effective & (op != "DELETE"), new).alias("after"),
    )


def final_table(stamped: DataFrame, base: DataFrame, spec: TableSpec) -> DataFrame:
    """The table after all writes: per key, the row after its last effective write."""
    key = list(spec.key)
    eff = stamped.filter("effective")
    last = eff.groupBy(*key).agg(
        F.max_by(F.struct(F.col("operation"), F.col("after")), F.col("write_id")).alias("_last")
    )
    kept_base = base.join(last, key, "left_anti")
    changed = last.filter(F.col("_last.operation") != "DELETE").select("_last.after.*")
    return kept_base.select(*changed.columns).unionByName(changed)


def image_columns(spec: TableSpec) -> list[str]:
    """Members of a captured row image: the key, business columns, version and time."""
    return [*spec.key, *[c for c in spec.value_columns if c != "updated_by"]]


def captured_changes(stamped: DataFrame, spec: TableSpec, *further: str) -> DataFrame:
    """One change record per effective write, with JSON images of the row before and after, and ``further`` columns."""
    cols = image_columns(spec)
    eff = stamped.filter("effective")
    before = F.when(F.col("before").isNotNull(), row_image(cols, "before"))
    after = F.when(F.col("after").isNotNull(), row_image(cols, "after"))
    return eff.select(
        "write_id", F.lit(spec.name).alias("table_name"), "operation",
        before.alias("before_json"), after.alias("after_json"), *further,
    )


def outbox_rows(changes: DataFrame, id_col: str, created_at: Column) -> DataFrame:
    """Outbox rows from change records: id, table, operation, payload and creation time."""
    return changes.select(
        F.col(id_col).cast("long").alias("id"),
        "table_name",
        "operation",
        payload(F.col("operation"), F.col("before_json"), F.col("after_json")).alias("record_data"),
        created_at.cast("timestamp").alias("created_at"),
        F.lit(False).alias("published"),
        F.lit(None).cast("timestamp").alias("published_at"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: list[str], compared: list[str]) -> DataFrame:
    """INSERT, UPDATE and DELETE records between two snapshots matched on ``key``.

    Nulls compare equal; ``changed_columns`` lists the differing columns of an
    UPDATE in ascending order. Rows equal in every compared column give nothing.
    """
    o = old.dropDuplicates().alias("o")
    n = new.dropDuplicates().alias("n")
    cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in key]
    j = o.join(n, cond, "full_outer")
    in_o = F.col(f"o.{key[0]}").isNotNull()
    in_n = F.col(f"n.{key[0]}").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in sorted(compared)]),
        lambda x: x.isNotNull(),
    )
    op = F.when(in_o & in_n, "UPDATE").when(in_n, "INSERT").otherwise("DELETE")
    out = j.select(
        *[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in key],
        op.alias("operation"),
        F.when(in_o & in_n, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.struct(*[F.col(f"o.{c}").alias(c) for c in old.columns]).alias("before"),
        F.struct(*[F.col(f"n.{c}").alias(c) for c in new.columns]).alias("after"),
        in_o.alias("_in_o"),
        in_n.alias("_in_n"),
    )
    return out.filter((F.col("operation") != "UPDATE") | (F.size("changed_columns") > 0))


def poll_candidates(table: DataFrame, cursor: Column) -> DataFrame:
    """Rows changed after the cursor (null ``updated_at`` is never polled), as UPDATE or DELETE."""
    return table.filter(F.col("updated_at") > cursor).withColumn(
        "operation", F.when(F.col("deleted_at").isNotNull(), "DELETE").otherwise("UPDATE")
    )


def polled_outbox(polled: DataFrame, columns: list[str]) -> DataFrame:
    """Outbox rows for polled rows. There are no old images, and the id is made of the row's time, version and key.

    So ids rise with time and version, and only a row that changed since gets a new one.
    """
    row = row_image(columns)
    part = lambda number: F.lpad(F.coalesce(number, F.lit(0)).cast("string"), 20, "0")
    return polled.select(
        F.concat_ws("-", part(F.unix_micros("updated_at")), part(F.col("version")), "id").alias("id"), F.lit("products").alias("table_name"), "operation",
        F.when(F.col("operation") == "DELETE", row).otherwise(F.concat(F.lit('{"after": '), row, F.lit("}"))).alias("record_data"),
        F.col("updated_at").alias("created_at"), F.lit(False).alias("published"), F.lit(None).cast("timestamp").alias("published_at"),
    )


def page_with_ties(candidates: DataFrame, n: int | None, order: list[str]) -> DataFrame:
    """The first ``n`` candidates by ``order`` plus every later one tied on the first column.

    The n-th row's time is found with a bounded top-n; the page is then a
    filter, so no tie at the page edge is lost.
    """
    if n is None:
        return candidates
    edge = candidates.orderBy(*order).limit(n).agg(F.max(order[0]).alias("_edge"))
    return candidates.filter(F.col(order[0]) <= edge.scalar())
