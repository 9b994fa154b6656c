"""Capture jobs: application writes, snapshots and polls turned into change records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import PRODUCTS, REPLICATION_COLUMNS, REPLICATOR_WRITER, USERS, TableSpec
from tidemark.operators import capture as cap
from tidemark.operators import publish as pub
from tidemark.operators.apply import apply_changes
from tidemark.plans.outbox import DATABASE, SITE, routed_pending, write_topics
from tidemark.sources.tables import as_utc, read_table, use_utc, work_path

NOW = "2025-04-01 00:00:00"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
PRODUCT_COMPARED = ["sku", "name", "price", "deleted_at", "version", "updated_at", "updated_by"]
POLLED_TOPIC = PRODUCTS.topic

# The polled products table as its snapshots hold it.
SNAPSHOT_SPEC = TableSpec(
    "products",
    ("id",),
    (("id", "long"), ("sku", "string"), ("name", "string"), ("price", "double"), ("deleted_at", "timestamp"),
     ("version", "long"), ("updated_at", "timestamp"), ("updated_by", "string")),
    polled=True,
)


def prepare_table(spark: SparkSession, folder: str, now=NOW, table: str = "rep_users") -> DataFrame:
    """A stored table made ready for replication: columns added, null versions and times filled."""
    use_utc(spark)
    return cap.prepare_table(read_table(spark, folder, table), as_utc(now))


def _writes_and_base(spark: SparkSession, folder: str):
    use_utc(spark)
    writes = read_table(spark, folder, "user_writes")
    base = read_table(spark, folder, "rep_users").select(*USERS.column_names)
    return writes, base


def stamp_versions(spark: SparkSession, folder: str, chunk_rows: int = 1 << 20) -> DataFrame:
    """Site A's users table after every application write, versions stamped as capture does."""
    writes, base = _writes_and_base(spark, folder)
    stamped = cap.stamp_writes(writes, base, USERS, chunk_rows)
    final = cap.final_table(stamped, base.drop("updated_by"), USERS)
    return final.select("id", "name", "email", "version", "updated_at")


def _capture(kept: DataFrame, queue: str | None) -> DataFrame:
    """Stores stamped writes, appends their outbox rows to ``queue``, by default a new folder, and returns the writes.

    The outbox id is the ``write_id``, so ids rise with write order and a repeated capture gives the same events again.
    """
    spark = kept.sparkSession
    path = work_path(spark, "captured_writes")
    kept.write.parquet(path)
    stored = spark.read.schema(kept.schema).parquet(path)
    changes = cap.captured_changes(stored, USERS, "written_at")
    cap.outbox_rows(changes, "write_id", F.col("written_at")).write.mode("append").parquet(queue or work_path(spark, "replication_queue"))
    return stored


def capture_changes(spark: SparkSession, folder: str, queue: str | None = None) -> DataFrame:
    """One change record per write that changes a users row, with its before and after images.

    The records are appended as outbox rows to the table at ``queue``.
    """
    writes, base = _writes_and_base(spark, folder)
    return cap.captured_changes(_capture(cap.stamp_writes(writes, base, USERS).where("effective"), queue), USERS)


def _not_replicated(writes: DataFrame, base: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    stamped = cap.stamp_writes(writes, base, USERS, chunk_rows)
    return stamped.where(F.col("effective") & ~F.col("writer").eqNullSafe(F.lit(REPLICATOR_WRITER)))


def capture_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows for the captured writes, with ids that rise with write order."""
    changes = cap.captured_changes(_not_replicated(*_writes_and_base(spark, folder)), USERS, "written_at")
    return cap.outbox_rows(changes, "write_id", F.col("written_at"))


def capture_user_writes(spark: SparkSession, folder: str, chunk_rows: int = 1 << 20, queue: str | None = None) -> DataFrame:
    """Captured users writes (replication's own writes skipped) with the row they leave.

    For DELETE the row is the one removed. The outbox rows are appended to the table at ``queue``.
    """
    kept = _capture(_not_replicated(*_writes_and_base(spark, folder), chunk_rows), queue)
    return kept.withColumn("row", F.coalesce("after", "before")).select(
        "write_id", "operation", *[F.col(f"row.{c}").alias(c) for c in ("id", "name", "email", "version", "updated_at")]
    )


def suppress_replicated_writes(
    spark: SparkSession, folder: str, writer: str = REPLICATOR_WRITER, captured_tables=("users",)
) -> DataFrame:
    """The writes that capture keeps: not made by the replicator, to a table with capture on."""
    use_utc(spark)
    writes = read_table(spark, folder, "user_writes")
    return cap.suppress_replicated_writes(writes, writer, tuple(captured_tables)).select("write_id", "writer")


def snapshots(spark: SparkSession, folder: str, snapshot_id: int) -> DataFrame:
    use_utc(spark)
    s = read_table(spark, folder, "product_snapshots").filter(F.col("snapshot_id") == snapshot_id)
    return s.drop("snapshot_id", "snapshot_at").dropDuplicates()


def capture_snapshot_diff(spark: SparkSession, folder: str, queue: str | None = None) -> DataFrame:
    """INSERT, UPDATE and DELETE records for products between snapshot 1 and snapshot 2.

    Their outbox rows are appended to the table at ``queue``, by default a new folder.
    """
    snapshot_outbox(spark, folder).write.mode("append").parquet(queue or work_path(spark, "replication_queue"))
    d = cap.snapshot_diff(snapshots(spark, folder, 1), snapshots(spark, folder, 2), ["id"], PRODUCT_COMPARED)
    return d.select(
        "id", "operation", F.col("before.version").alias("before_version"),
        F.col("after.version").alias("after_version"), "changed_columns",
    )


def snapshot_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows for the snapshot changes.

    Their ids rise from snapshot to snapshot: they are the snapshot's number, followed by 50 bits for the place of
    the change in it. That is room for 2^17 sorted partitions and 8,191 snapshots.
    """
    d = cap.snapshot_diff(snapshots(spark, folder, 1), snapshots(spark, folder, 2), ["id"], PRODUCT_COMPARED)
    d = d.orderBy("id").withColumn("place", F.monotonically_increasing_id())
    cols = ["id", "sku", "name", "price", "deleted_at", "version", "updated_at", "updated_by"]
    d = d.select(
        (F.lit(2 << 50) + F.col("place")).alias("change_id"), F.lit("products").alias("table_name"), "operation",
        F.when(F.col("_in_o"), cap.row_image(cols, "before")).alias("before_json"),
        F.when(F.col("_in_n"), cap.row_image(cols, "after")).alias("after_json"),
    )
    return cap.outbox_rows(d, "change_id", F.lit(as_utc(NOW)))


def capture_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where applying the snapshot changes to snapshot 1 does not give snapshot 2."""
    old = snapshots(spark, folder, 1)
    new = snapshots(spark, folder, 2)
    d = cap.snapshot_diff(old, new, ["id"], PRODUCT_COMPARED)
    cols = PRODUCT_COMPARED
    image = F.when(F.col("_in_n"), F.col("after")).otherwise(F.col("before"))
    changes = d.select(
        "id",
        F.lit(0).cast("long").alias("seq"),
        F.lit(0).alias("tie"),
        F.lit(None).cast("string").alias("event_id"),
        "operation",
        F.coalesce(image.getField("version"), F.lit(0).cast("long")).alias("v"),
        *[x for c in cols for x in (image.getField(c).alias(f"a_{c}"), F.lit(True).alias(f"p_{c}"))],
    )
    spec = SNAPSHOT_SPEC
    result = apply_changes(old.select(*spec.column_names), changes, spec).table
    r = result.alias("r")
    n = new.alias("n")
    j = r.join(n, F.col("r.id") == F.col("n.id"), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}"))
    problem = (
        F.when(F.col("r.id").isNull(), "missing").when(F.col("n.id").isNull(), "extra")
        .when(~same, "different")
    )
    return j.select(F.coalesce(F.col("r.id"), F.col("n.id")).alias("id"), problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def products_cursor(spark: SparkSession, folder: str) -> DataFrame:
    state = read_table(spark, folder, "sync_state").filter(F.col("table_name") == "products")
    return state


def _cursor_value(spark: SparkSession, folder: str):
    c = products_cursor(spark, folder).agg(F.max("last_sync_timestamp").alias("c"))
    return F.coalesce(c.scalar(), F.lit(EPOCH))


def _polled(spark: SparkSession, folder: str) -> DataFrame:
    return cap.poll_candidates(snapshots(spark, folder, 2), _cursor_value(spark, folder))


def poll_products(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Products changed since the stored cursor, one UPDATE or DELETE per row, sent to the periodic topic.

    ``location`` receives the messages under ``topics`` and, once they are written, the advanced cursors as ``sync_state``.
    """
    location, polled = location or work_path(spark, "polled_products"), _polled(spark, folder)
    rows = cap.polled_outbox(polled, PRODUCTS.column_names)
    write_topics(pub.messages(routed_pending(rows, SITE, DATABASE, NOW)), f"{location}/topics")
    advance_cursors(read_table(spark, folder, "sync_state"), polled, "products", NOW).write.parquet(f"{location}/sync_state")
    return polled.select("id", "operation", "version", "updated_at", "deleted_at", F.lit(POLLED_TOPIC).alias("topic"))


def poll_changes(spark: SparkSession, folder: str, n: int | None = 1000) -> DataFrame:
    """One page of changed products by (updated_at, version, id), keeping ties at the page edge."""
    table = snapshots(spark, folder, 2)
    cand = cap.poll_candidates(table, _cursor_value(spark, folder))
    page = cap.page_with_ties(cand, n, ["updated_at", "version", "id"])
    return page.select("id", "operation", "version", "updated_at")


def advance_cursors(state: DataFrame, polled: DataFrame, table_name: str, now) -> DataFrame:
    """Move ``table_name``'s cursor to the newest polled time; an empty poll changes nothing."""
    newest = polled.agg(F.max("updated_at").alias("_newest")).withColumn("table_name", F.lit(table_name))
    j = state.join(newest, "table_name", "left")
    moved = F.col("_newest").isNotNull()
    return j.select(
        "table_name",
        F.when(moved, F.col("_newest")).otherwise(F.col("last_sync_timestamp")).alias("last_sync_timestamp"),
        "last_sync_version",
        F.when(moved, F.lit(as_utc(now))).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def advance_sync_state(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """The poll cursors after polling products without a page limit."""
    use_utc(spark)
    state = read_table(spark, folder, "sync_state")
    return advance_cursors(state, _polled(spark, folder), "products", now)


def readiness(df: DataFrame, name: str) -> DataFrame:
    cols = set(df.columns)
    has = all(c in cols for c, _ in REPLICATION_COLUMNS)
    nv = F.count_if(F.col("version").isNull()) if "version" in cols else F.lit(0)
    nt = F.count_if(F.col("updated_at").isNull()) if "updated_at" in cols else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        nv.cast("long").alias("null_version"),
        nt.cast("long").alias("null_updated_at"),
    ).select(F.lit(name).alias("table_name"), F.lit(has).alias("has_columns"), "row_count", "null_version",
             "null_updated_at")


def table_readiness(spark: SparkSession, folder: str,
                    tables=("rep_users", "rep_orders", "rep_order_items", "product_snapshots")) -> DataFrame:
    """Per table: replication columns present, row count, rows needing version or time filled."""
    use_utc(spark)
    parts = [readiness(read_table(spark, folder, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
