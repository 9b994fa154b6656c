"""Consumer-side jobs over the topic messages: decoding, validation, ledger and lag.

Each job reads its tables from ``folder`` and returns a DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import consume
from tidemark.model import parse_columns, struct_type
from tidemark.sources.tables import as_utc, read_table, use_utc, work_path

OWN_SITE = "contour_b"
GROUP_ID = "replicator_contour_b"
DEFAULT_TOPICS = ("users_changes", "orders_changes", "order_items_changes", "products_changes_periodic")
NOW = "2025-04-01 00:00:00"

MESSAGE_SCHEMA = struct_type(parse_columns(
    "topic string, key string, value string, partition int, offset long, arrived_at timestamp"
))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "change_messages")


def decode_events(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The messages that decode as JSON events, with their typed fields.

    Every message is parsed once and written to one of two parts of ``location``: ``decoded=true``, or
    ``decoded=false`` for those set aside, which keep their topic, partition and offset.
    """
    location = location or work_path(spark, "decoded_events")
    parsed = consume.decode_messages(messages(spark, folder)).select(*consume.DECODED_COLUMNS, "decoded")
    parsed.write.partitionBy("decoded").parquet(location)
    return spark.read.schema(parsed.schema).parquet(location).where("decoded").drop("decoded")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its rejection reason, or null when it may be applied."""
    return consume.validate_events(messages(spark, folder))


def drop_own_events(spark: SparkSession, folder: str, site: str = OWN_SITE) -> DataFrame:
    """Decoded events not produced by ``site``; events without a source are kept."""
    d = consume.decode_events(messages(spark, folder))
    return consume.drop_own_events(d, site).select("topic", "partition", "offset", "event_id", "site")


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events that are not in the ledger, first delivery of each event id."""
    d = consume.decode_events(messages(spark, folder))
    ledger = read_table(spark, folder, "processed_events")
    return consume.dedupe_events(d, ledger).select("topic", "partition", "offset", "event_id")


def read_topics(
    source: DataFrame,
    positions: DataFrame | None,
    topics: tuple[str, ...] = DEFAULT_TOPICS,
    start: str = "committed",
    group_id: str = GROUP_ID,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """The subscribed topics from the earliest position or from a group's committed positions.

    The message columns must match ``schema``; a mismatch is an error rather
    than a silent cast. A partition without a committed position starts at
    its earliest message.
    """
    got = {f.name: f.dataType for f in source.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if any(got.get(n) != t for n, t in want.items()):
        raise ValueError(f"message columns {source.schema.simpleString()} do not match {schema.simpleString()}")
    if start not in ("earliest", "committed"):
        raise ValueError(f"start must be 'earliest' or 'committed', not {start!r}")
    m = source.filter(F.col("topic").isin(*topics)).select(*schema.fieldNames())
    if start == "earliest":
        return m
    pos = (
        positions.filter(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("_from"))
    )
    return (
        m.join(pos, ["topic", "partition"], "left")
        .filter(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
        .select(*schema.fieldNames())
    )


def topic_read(
    spark: SparkSession,
    folder: str,
    topics: tuple[str, ...] = DEFAULT_TOPICS,
    start: str = "committed",
    group_id: str = GROUP_ID,
) -> DataFrame:
    """Messages of the subscribed topics from the chosen start position."""
    return read_topics(
        messages(spark, folder), read_table(spark, folder, "consumer_offsets"), topics, start, group_id
    )


def recorded_events(m: DataFrame, ledger: DataFrame, site: str) -> DataFrame:
    """Events a batch records in the ledger: decoded, not own-site, new, first delivery, valid."""
    v = consume.validate_messages(m).filter("decoded")
    v = consume.drop_own_events(v, site)
    firsts = consume.dedupe_events(v, ledger)
    return firsts.filter(F.col("reason").isNull())


def record_processed(
    spark: SparkSession, folder: str, now: str | dt.datetime = NOW, site: str = OWN_SITE
) -> DataFrame:
    """The ledger after a batch: the old entries plus one per recorded event."""
    m = messages(spark, folder)
    ledger = read_table(spark, folder, "processed_events")
    new = consume.ledger_entries(recorded_events(m, ledger, site), F.lit(as_utc(now)))
    return ledger.select("event_id", "table_name", "processed_at").unionByName(new)


def consumer_counters(spark: SparkSession, folder: str, site: str = OWN_SITE) -> DataFrame:
    """Processed, skipped and failed counts of a batch over all messages, and the error rate."""
    return consume.consumer_counters(messages(spark, folder), read_table(spark, folder, "processed_events"), site)


def lag_per_topic(m: DataFrame, positions: DataFrame, group_id: str = GROUP_ID) -> DataFrame:
    """Unconsumed messages per topic for one consumer group.

    The positions table holds one row per (group, topic, partition), so it is
    joined on its small side; every topic of the messages gets a row.
    """
    pos = (
        positions.filter(F.col("group_id") == group_id)
        .groupBy("topic", "partition")
        .agg(F.max("committed_offset").alias("_from"))
    )
    j = m.select("topic", "partition", "offset").join(pos, ["topic", "partition"], "left")
    unconsumed = F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))
    return j.groupBy("topic").agg(F.count_if(unconsumed).cast("long").alias("lag"))


def consumer_lag(spark: SparkSession, folder: str, group_id: str = GROUP_ID) -> DataFrame:
    """Messages the group has not consumed yet, per topic."""
    return lag_per_topic(messages(spark, folder), read_table(spark, folder, "consumer_offsets"), group_id)


def rejected_messages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and reason, with the first and last arrival."""
    v = consume.validate_messages(messages(spark, folder)).filter(F.col("reason").isNotNull())
    return v.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def delivery_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery delay (arrival minus event time) per topic.

    ``percentile_approx`` keeps a bounded sketch per topic and merges sketches
    map-side, so a topic of any size is summarized without collecting it; an
    accuracy of 10000 bounds the rank error at 0.01 %.
    """
    d = consume.decode_messages(messages(spark, folder)).filter("decoded")
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    d = d.withColumn("delay", delay)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("topic").agg(F.count(F.lit(1)).cast("long").alias("messages"), q.alias("_q"))
    return out.select(
        "topic", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_changed_keys(spark: SparkSession, folder: str, size_log2: int = 14) -> DataFrame:
    """Approximate distinct rows changed per table and hour, from sketches of 2**``size_log2`` counters (under 1 % standard error)."""
    v = consume.validate_messages(messages(spark, folder)).filter(F.col("reason").isNull())
    key = F.when(
        F.col("table_name") == "order_items",
        F.concat_ws("-", F.col("order_id").cast("string"), F.col("item_id").cast("string")),
    ).otherwise(F.col("key_id").cast("string"))
    return (
        v.withColumn("hour", F.date_trunc("hour", F.col("ts")))
        .groupBy("table_name", "hour")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, size_log2)).cast("long").alias("changed_keys"))
    )
