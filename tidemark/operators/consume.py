"""Consuming topic messages: decode, validate, drop own-site events, deduplicate.

A topic message is ``(topic, key, value, partition, offset, arrived_at)`` with
a JSON event as its value. Decoding never fails a batch: a message whose value
is not a JSON object with a text ``event_id`` is set aside as ``malformed``.
Order within a key is the topic offset; equal offsets (which only happen
across partitions) are ordered by topic and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import events as ev
from tidemark.model import OPERATIONS, REGISTRY, TableSpec

MESSAGE_COLUMNS = ["topic", "key", "value", "partition", "offset", "arrived_at"]

DECODED_COLUMNS = [
    "topic", "partition", "offset", "event_id", "ts", "site", "table_name", "operation",
    "key_id", "order_id", "item_id", "version", "has_before", "has_after",
]

# Rejection reasons, in the order they are tested.
REASONS = ("malformed", "unknown_operation", "missing_after", "unregistered_table", "null_key")


def spread(messages: DataFrame) -> DataFrame:
    """Messages spread over at least the cluster's default parallelism.

    JSON parsing is the costly part of decoding. A large topic already scans
    as many splits; a small file with few row groups would otherwise be parsed
    by a handful of tasks, so it is hashed out by message position first.
    """
    if messages.isStreaming:
        return messages
    spark = messages.sparkSession
    want = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= want:
        return messages
    return messages.repartition(want, "topic", "partition", "offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded event fields and a ``decoded`` flag.

    Keeps the parsed event as the variant column ``event`` so that callers can
    read table images from it; it is pruned away when unused.
    """
    # The parsed event is read by many expressions. Guarding it with the
    # (always true, but nondeterministic) partition-id test keeps filters on
    # decoded fields from being pushed below this projection, where each of
    # them would parse the JSON text again.
    event = F.when(F.spark_partition_id() >= 0, ev.parse("value"))
    m = spread(messages).withColumn("event", event)
    after = ev.member(F.col("event"), "after")
    before = ev.member(F.col("event"), "before")
    table = ev.get(F.col("event"), "table", "string")
    is_items = F.coalesce(table == "order_items", F.lit(False))
    m = m.select(
        *[F.col(c) for c in messages.columns],
        F.col("event"),
        ev.is_text(ev.member(F.col("event"), "event_id")).alias("decoded"),
        ev.get(F.col("event"), "event_id", "string").alias("event_id"),
        ev.get(F.col("event"), "timestamp", "timestamp").alias("ts"),
        ev.get(F.col("event"), "source.contour", "string").alias("site"),
        ev.get(F.col("event"), "source.database", "string").alias("database"),
        table.alias("table_name"),
        ev.get(F.col("event"), "operation", "string").alias("operation"),
        F.when(~is_items, ev.get(F.col("event"), "primary_key.id", "bigint")).alias("key_id"),
        F.when(is_items, ev.get(F.col("event"), "primary_key.order_id", "bigint")).alias("order_id"),
        F.when(is_items, ev.get(F.col("event"), "primary_key.item_id", "bigint")).alias("item_id"),
        ev.is_object(before).alias("has_before"),
        ev.is_object(after).alias("has_after"),
    )
    image = F.when(F.col("has_after"), after).when(F.col("has_before"), before)
    return m.withColumn("version", ev.number_as_long(ev.member(image, "version")))


def decode_events(messages: DataFrame) -> DataFrame:
    """The messages that decode, as typed change events (one row per message)."""
    return decode_messages(messages).filter("decoded").select(*DECODED_COLUMNS)


def reason_column(registered: tuple[str, ...] = tuple(REGISTRY)) -> Column:
    """Why a decoded message may not be applied, or null when it may."""
    op = F.col("operation")
    table = F.col("table_name")
    upsert = op.isin("INSERT", "UPDATE")
    items = table == "order_items"
    null_key = F.when(items, F.col("order_id").isNull() | F.col("item_id").isNull()).otherwise(
        F.col("key_id").isNull()
    )
    return (
        F.when(~F.col("decoded"), "malformed")
        .when(~F.coalesce(op.isin(*OPERATIONS), F.lit(False)), "unknown_operation")
        .when(upsert & ~F.col("has_after"), "missing_after")
        .when(~F.coalesce(table.isin(*registered), F.lit(False)), "unregistered_table")
        .when(null_key, "null_key")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and a rejection ``reason`` (null when valid)."""
    return decode_messages(messages).withColumn("reason", reason_column())


def validate_events(messages: DataFrame) -> DataFrame:
    """One row per message: where it is, its event id and why it is rejected."""
    return validate_messages(messages).select(
        "topic", "partition", "offset", F.when(F.col("decoded"), F.col("event_id")).alias("event_id"),
        "reason",
    )


def drop_own_events(decoded: DataFrame, site: str) -> DataFrame:
    """Drop events whose source site is ``site`` (exact text); a null or empty site is kept."""
    return decoded.filter(~F.col("site").eqNullSafe(F.lit(site)))


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the smallest (offset, topic, partition).

    The winning position per id is found with a narrow aggregation (combined
    map-side, so a hot event id never lands whole in one task) and the rows
    are kept with a semi join; the event payload is not carried through the
    aggregation.
    """
    pos = F.struct(F.col("offset"), F.col("topic"), F.col("partition"))
    winners = (
        events.select("event_id", "offset", "topic", "partition")
        .groupBy("event_id")
        .agg(F.min(pos).alias("_w"))
        .select("event_id", "_w.*")
    )
    return events.join(winners, ["event_id", "offset", "topic", "partition"], "left_semi")


def not_in_ledger(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events whose id is not recorded in the ledger (exact text)."""
    return events.join(ledger.select("event_id").distinct(), "event_id", "left_anti")


def dedupe_events(decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop ledger hits, then keep the first delivery of each remaining event id."""
    return first_delivery(not_in_ledger(decoded, ledger))


def table_changes(accepted: DataFrame, spec: TableSpec) -> DataFrame:
    """The change frame of one table from accepted, deduplicated events.

    Columns: the key, ``seq`` (offset), ``tie`` (topic, partition), event id,
    site, event time ``ts``, operation, incoming version ``v``, and per non-key column the image
    value ``a_<col>`` with its carried flag ``p_<col>``.
    """
    event = F.col("event") if "event" in accepted.columns else ev.parse("value")
    after = ev.member(event, "after")
    if spec.key == ("id",):
        keys = [F.col("key_id").alias("id")]
    else:
        keys = [F.col(k) for k in spec.key]
    return accepted.filter(F.col("table_name") == spec.name).select(
        *keys,
        F.col("offset").alias("seq"),
        F.struct("topic", "partition").alias("tie"),
        "event_id",
        "site",
        "ts",
        "operation",
        F.col("version").alias("v"),
        *ev.image_columns(after, spec),
    )


def ledger_entries(events: DataFrame, now: Column) -> DataFrame:
    """Ledger rows for recorded events: id, table and the time of recording."""
    return events.select("event_id", "table_name", now.cast("timestamp").alias("processed_at"))


def consumer_counters(messages: DataFrame, ledger: DataFrame, site: str) -> DataFrame:
    """Processed, skipped and failed message counts of one consumer batch.

    skipped: own-site events. failed: messages that do not decode, plus other
    events that are neither ledger hits nor later repeats and are rejected.
    processed: everything else.
    """
    v = validate_messages(messages)
    own = F.col("decoded") & F.col("site").eqNullSafe(F.lit(site))
    seen = ledger.select("event_id").distinct().withColumn("_in_ledger", F.lit(True))
    candidates = v.filter(F.col("decoded") & ~own)
    firsts = first_delivery(
        candidates.join(seen, "event_id", "left_anti").select("event_id", "offset", "topic", "partition")
    ).withColumn("_first", F.lit(True))
    judged = (
        v.join(firsts, ["event_id", "offset", "topic", "partition"], "left")
        .withColumn(
            "_class",
            F.when(~F.col("decoded"), "failed")
            .when(own, "skipped")
            .when(F.col("_first").isNotNull() & F.col("reason").isNotNull(), "failed")
            .otherwise("processed"),
        )
    )
    return counters_from_classes(judged)


def counters_from_classes(judged: DataFrame) -> DataFrame:
    c = F.col("_class")
    out = judged.agg(
        F.count_if(c == "processed").cast("long").alias("processed"),
        F.count_if(c == "skipped").cast("long").alias("skipped"),
        F.count_if(c == "failed").cast("long").alias("failed"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )
    return out.withColumn(
        "error_rate", F.when(F.col("total") > 0, F.col("failed") / F.col("total")).cast("double")
    )
