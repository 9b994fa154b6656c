"""Replicating all tables of a site whose writes are logged by several writers.

Every writer numbers its own writes. A write's outbox id is made of its position and its
writer, so ids need no common counter, are the same when a write is captured again, and rise with each
further write to a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ORDER_ITEMS, ORDERS, PRODUCTS, REPLICATOR_WRITER, USERS
from tidemark.operators import capture as cap
from tidemark.operators.combined import COMBINED, SPECS, combine, row_keys
from tidemark.plans.capture import snapshots
from tidemark.plans.consumer_batch import ReplicaState, commit, consume_batch, load_generation
from tidemark.plans.end_to_end import SOURCE_DATABASE, SOURCE_SITE, TARGET_SITE, outbox_to_messages
from tidemark.plans.replica import stored_table
from tidemark.sources.tables import as_utc, read_table, use_utc, work_path

CAPTURED = (USERS, ORDERS, ORDER_ITEMS)
WRITERS = 1024
LAST_POSITION = 1 << 52
CHUNK = WRITERS << 20  # in ids: about a million positions
LAST_POLL = "2025-03-16 00:00:00"
NOW = "2025-04-01 00:00:00"


def in_range() -> Column:
    """Whether a write's id can be made of its writer and position."""
    known = F.col("writer_id").between(0, WRITERS - 1) & F.col("position").between(0, LAST_POSITION)
    return F.coalesce(known, F.lit(False))


def numbered(writes: DataFrame) -> DataFrame:
    """Writes to the replicated tables as rows of the combined table, with their outbox id as ``write_id``."""
    table = F.col("table_name")
    business = {c: kind for c, kind in COMBINED.columns if c not in (*COMBINED.key, "version", "updated_at", "updated_by")}
    holders = {c: [s.name for s in CAPTURED if c in s.value_columns] for c in business}
    values = [F.when(table.isin(*holders[c]), F.col(c)).cast(kind).alias(c) if holders[c] else F.lit(None).cast(kind).alias(c) for c, kind in business.items()]
    return writes.where(in_range() & table.isin(*[s.name for s in CAPTURED])).select(
        (F.col("position") * WRITERS + F.col("writer_id")).alias("write_id"), "written_at", F.col("application").alias("writer"), "operation",
        "table_name", F.when(table == "users", F.col("user_id")).otherwise(F.col("order_id")).alias("key_1"),
        F.when(table == "order_items", F.col("item_id")).otherwise(0).alias("key_2"), *values, "version", "updated_at",
    )


def row_image(row: str) -> Column:
    """A row of the combined table as JSON with the columns of its own table."""
    images = []
    for spec in CAPTURED:
        stored_as = dict(zip(spec.key, ("key_1", "key_2")))
        fields = [F.col(f"{row}.{stored_as.get(c, c)}").alias(c) for c in cap.image_columns(spec)]
        images.append(F.when(F.col("table_name") == spec.name, F.to_json(F.struct(*fields), cap.JSON_OPTIONS)))
    return F.when(F.col(row).isNotNull(), F.coalesce(*images))


def captured_writes(spark: SparkSession, folder: str, location: str, tables: tuple[str, ...] = tuple(s.name for s in CAPTURED)) -> DataFrame:
    """The writes to ``tables`` that changed a row and were not made by replication, with the row before and after.

    Their outbox rows go to ``replication_queue`` under ``location``; writes whose writer or position is out of range go to ``set_aside``.
    """
    writes = read_table(spark, folder, "table_writes")
    writes.where(~in_range()).write.parquet(f"{location}/set_aside")
    stored = combine({s.name: stored_table(spark, folder, s) for s in CAPTURED})
    stamped = cap.stamp_writes(numbered(writes), stored, COMBINED, CHUNK)
    kept = stamped.where(F.col("effective") & ~F.col("writer").eqNullSafe(REPLICATOR_WRITER) & F.col("table_name").isin(*tables))
    kept.write.parquet(f"{location}/captured")
    kept = spark.read.parquet(f"{location}/captured")
    images = kept.select("write_id", "table_name", "operation", "written_at", row_image("before").alias("before_json"), row_image("after").alias("after_json"))
    cap.outbox_rows(images, "write_id", F.col("written_at")).write.parquet(f"{location}/replication_queue")
    return kept


def outbox_ids_from_positions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """One row per captured write of any writer to any table, with its outbox id."""
    use_utc(spark)
    kept = captured_writes(spark, folder, location or work_path(spark, "site_writes"))
    row = F.coalesce("after", "before")
    key = F.when(F.col("table_name") == "order_items", F.concat_ws("-", "key_1", "key_2")).otherwise(F.col("key_1").cast("string"))
    return kept.select(
        F.col("write_id").alias("outbox_id"), (F.col("write_id") % WRITERS).alias("writer_id"),
        F.expr(f"write_id div {WRITERS}").alias("position"),
        "table_name", "operation", key.alias("key"), row["version"].alias("version"), row["updated_at"].alias("updated_at"),
    )


def replicate_all_tables(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Site B's final tables after all of site A's writes and polled products reached it.

    ``location`` receives site A's outbox, the topics, and site B's committed tables and ledger.
    """
    use_utc(spark)
    location = location or work_path(spark, "all_tables")
    captured_writes(spark, folder, f"{location}/site_a")
    outbox = spark.read.parquet(f"{location}/site_a/replication_queue")
    polled = cap.polled_outbox(cap.poll_candidates(snapshots(spark, folder, 2), F.lit(as_utc(LAST_POLL))), PRODUCTS.column_names)
    for rows, offset in ((outbox, "offset"), (polled, "key")):  # a poll sends each product once at most
        messages = outbox_to_messages(rows, SOURCE_SITE, SOURCE_DATABASE, as_utc(NOW)).withColumn("offset", F.col(offset).cast("long"))
        messages.write.mode("append").partitionBy("topic").parquet(f"{location}/topics")
    tables = {s.name: stored_table(spark, folder, s) for s in CAPTURED}
    tables["products"] = snapshots(spark, folder, 1).select(*PRODUCTS.column_names).distinct()
    ledger = spark.createDataFrame([], "event_id string, table_name string, processed_at timestamp")
    delivered = spark.read.parquet(f"{location}/topics")
    commit(spark, consume_batch(ReplicaState(tables, ledger), delivered, TARGET_SITE, NOW), f"{location}/site_b", 0)
    final = load_generation(spark, f"{location}/site_b", 0).tables
    return combine({s.name: final[s.name] for s in SPECS}).select("table_name", *row_keys(), "version", "updated_at")
