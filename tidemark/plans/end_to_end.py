"""End-to-end replication of site A's users writes to site B.

Site A captures its application writes into outbox rows (replication's own
writes are not captured), publishes them as keyed topic messages, and site B
consumes them with its own ledger. Every step is materialized in its own new
folder under the session's checkpoint directory, as the two sites would
exchange them: outbox, topic files, then B's committed generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import USERS
from tidemark.operators import publish as pub
from tidemark.plans.capture import capture_outbox
from tidemark.plans.consumer_batch import LEDGER_COLUMNS, ReplicaState, commit, consume_batch, load_generation
from tidemark.plans.replica import empty_table, stored_table
from tidemark.sources.tables import read_table, use_utc, work_path

SOURCE_SITE = "contour_a"
SOURCE_DATABASE = "core_a"
TARGET_SITE = "contour_b"
NOW = "2025-04-01 00:00:00"


def outbox_to_messages(outbox: DataFrame, site: str, database: str, now) -> DataFrame:
    """Topic messages for outbox rows: one partition per topic, offsets in outbox order."""
    routed = pub.route_events(pub.build_events(outbox, site, database, now))
    msgs = pub.messages(routed).join(routed.select("outbox_id", "created_at"), "outbox_id")
    return msgs.select(
        "topic", "key", "value", F.lit(0).alias("partition"), F.col("outbox_id").alias("offset"),
        F.col("created_at").alias("arrived_at"),
    )


def end_to_end_replication(spark: SparkSession, folder: str, workdir: str | None = None) -> DataFrame:
    """Site B's users table after A's captured writes are published and applied."""
    use_utc(spark)
    workdir = workdir or work_path(spark, "end_to_end")
    outbox = capture_outbox(spark, folder)
    outbox.write.mode("errorifexists").parquet(f"{workdir}/site_a/replication_queue")
    stored_outbox = spark.read.parquet(f"{workdir}/site_a/replication_queue")
    from tidemark.sources.tables import as_utc

    msgs = outbox_to_messages(stored_outbox, SOURCE_SITE, SOURCE_DATABASE, as_utc(NOW))
    msgs.write.mode("errorifexists").partitionBy("topic").parquet(f"{workdir}/topics")
    delivered = spark.read.parquet(f"{workdir}/topics").select(
        "topic", "key", "value", "partition", "offset", "arrived_at"
    )
    base = stored_table(spark, folder, USERS)
    tables = {"users": base}
    from tidemark.model import ORDER_ITEMS, ORDERS, PRODUCTS

    for spec in (ORDERS, ORDER_ITEMS, PRODUCTS):
        tables[spec.name] = empty_table(spark, spec)
    ledger = spark.createDataFrame([], "event_id string, table_name string, processed_at timestamp")
    result = consume_batch(ReplicaState(tables, ledger.select(*LEDGER_COLUMNS)), delivered, TARGET_SITE, NOW)
    commit(spark, result, f"{workdir}/site_b", 0)
    users = load_generation(spark, f"{workdir}/site_b", 0).tables["users"]
    return users.select("id", "name", "email", "version", "updated_at")


__all__ = ["end_to_end_replication", "outbox_to_messages", "read_table"]
