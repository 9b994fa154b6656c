"""Outbox and ledger reports: backlog, throughput, lag and alerts.

All reports are aggregations or bounded top-k sorts over the service tables;
``now`` is a parameter so results are reproducible. Each ``*_SQL`` constant
states the same report in plain SQL over tables registered under their own
names, for use as a cross-check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.consumer import GROUP_ID, OWN_SITE, lag_per_topic
from tidemark.operators import consume
from tidemark.sources.tables import as_utc, read_table, use_utc

NOW = "2025-04-01 00:00:00"

# Alert thresholds: lag in seconds (warning, critical), backlog rows, consumer lag messages, error rate.
LAG_WARNING_S = 10
LAG_CRITICAL_S = 30
BACKLOG_ALERT = 10000
CONSUMER_LAG_ALERT = 1000
ERROR_RATE_ALERT = 0.01


def outbox(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "replication_queue")


def pending(df: DataFrame) -> DataFrame:
    """Rows waiting to be published; a null ``published`` is not pending."""
    return df.filter(F.col("published") == F.lit(False))


def _now(now) -> Column:
    return F.lit(as_utc(now))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, with microseconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pending rows per table and operation with oldest and newest creation time, largest first."""
    return (
        pending(outbox(spark, folder))
        .groupBy("table_name", "operation")
        .agg(
            F.count(F.lit(1)).cast("long").alias("pending"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )
        .orderBy(F.desc("pending"), "table_name", "operation")
    )


BACKLOG_SUMMARY_SQL = """
SELECT table_name, operation, count(*) AS pending, min(created_at) AS oldest, max(created_at) AS newest
FROM replication_queue WHERE published = false
GROUP BY table_name, operation ORDER BY pending DESC, table_name, operation
"""


def queue_status(spark: SparkSession, folder: str) -> DataFrame:
    """Total, published and unpublished counts per table, plus an overall row (table null)."""
    df = outbox(spark, folder)
    return df.rollup("table_name").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("published") == F.lit(True)).cast("long").alias("published"),
        F.count_if(F.col("published") == F.lit(False)).cast("long").alias("unpublished"),
    )


QUEUE_STATUS_SQL = """
SELECT table_name, count(*) AS total, count(*) FILTER (WHERE published) AS published,
       count(*) FILTER (WHERE NOT published) AS unpublished
FROM replication_queue GROUP BY ROLLUP (table_name)
"""


def stale_backlog(spark: SparkSession, folder: str, now=NOW, age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per table, pending rows created more than ``age`` before ``now`` and the oldest of them."""
    cutoff = _now(now) - F.lit(age)
    return (
        pending(outbox(spark, folder))
        .filter(F.col("created_at") < cutoff)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("long").alias("overdue"), F.min("created_at").alias("oldest"))
    )


STALE_BACKLOG_SQL = """
SELECT table_name, count(*) AS overdue, min(created_at) AS oldest
FROM replication_queue
WHERE published = false AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY table_name
"""


def stuck_events(
    spark: SparkSession, folder: str, now=NOW, k: int = 20, age: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """The ``k`` oldest rows pending for longer than ``age``, with their age in seconds."""
    n = _now(now)
    return (
        pending(outbox(spark, folder))
        .filter(F.col("created_at") < n - F.lit(age))
        .orderBy("created_at", "id")
        .limit(k)
        .select("id", "table_name", "operation", "created_at",
                seconds_between(n, F.col("created_at")).alias("age_seconds"))
    )


STUCK_EVENTS_SQL = """
SELECT id, table_name, operation, created_at,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(created_at)) / 1e6 AS age_seconds
FROM replication_queue
WHERE published = false AND created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 HOUR
ORDER BY created_at, id LIMIT 20
"""


def operation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows per table and operation, most frequent first."""
    return (
        outbox(spark, folder)
        .groupBy("table_name", "operation")
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
        .orderBy(F.desc("events"), "table_name", "operation")
    )


OPERATION_DISTRIBUTION_SQL = """
SELECT table_name, operation, count(*) AS events FROM replication_queue
GROUP BY table_name, operation ORDER BY events DESC, table_name, operation
"""


def recent_activity(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Outbox rows created per table in the hour before ``now`` (no upper bound)."""
    return (
        outbox(spark, folder)
        .filter(F.col("created_at") > _now(now) - F.expr("INTERVAL 1 HOUR"))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
        .orderBy(F.desc("events"), "table_name")
    )


RECENT_ACTIVITY_SQL = """
SELECT table_name, count(*) AS events FROM replication_queue
WHERE created_at > TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY table_name ORDER BY events DESC, table_name
"""


def event_rate(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Per table over the last day: count, first and last time, and seconds per event."""
    out = (
        outbox(spark, folder)
        .filter(F.col("created_at") > _now(now) - F.expr("INTERVAL 1 DAY"))
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
    )
    return out.withColumn(
        "avg_seconds_per_event", seconds_between(F.col("last_event"), F.col("first_event")) / F.col("events")
    )


EVENT_RATE_SQL = """
SELECT table_name, count(*) AS events, min(created_at) AS first_event, max(created_at) AS last_event,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / count(*) AS avg_seconds_per_event
FROM replication_queue WHERE created_at > TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 DAY
GROUP BY table_name
"""


def latest_events(spark: SparkSession, folder: str, k: int = 10, table: str | None = None) -> DataFrame:
    """The ``k`` outbox rows with the largest ids, optionally of one table."""
    df = outbox(spark, folder)
    if table is not None:
        df = df.filter(F.col("table_name") == table)
    return df.orderBy(F.desc("id")).limit(k).select(
        "id", "table_name", "operation", "created_at", "published", "record_data"
    )


LATEST_EVENTS_SQL = """
SELECT id, table_name, operation, created_at, published, record_data
FROM replication_queue ORDER BY id DESC LIMIT 10
"""


def latest_processed(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently recorded ledger entries; ties by event id, null times last."""
    use_utc(spark)
    return (
        read_table(spark, folder, "processed_events")
        .orderBy(F.col("processed_at").desc_nulls_last(), F.col("event_id").asc())
        .limit(k)
        .select("event_id", "table_name", "processed_at")
    )


LATEST_PROCESSED_SQL = """
SELECT event_id, table_name, processed_at FROM processed_events
ORDER BY processed_at DESC NULLS LAST, event_id LIMIT 10
"""


def json_text(variant: Column) -> Column:
    """A JSON value as text: strings without quotes, other values as JSON, null for null or missing."""
    from tidemark.functions import events as ev

    return F.when(ev.is_text(variant), F.try_variant_get(variant, "$", "string")).when(
        variant.isNotNull() & ~F.is_variant_null(variant), F.to_json(variant)
    )


def field_changes(
    spark: SparkSession, folder: str, table: str = "users", fields: tuple[str, ...] = ("name", "email")
) -> DataFrame:
    """Old and new values of chosen fields in UPDATEs, and the removed values of DELETEs."""
    from tidemark.functions import events as ev

    df = outbox(spark, folder).filter(
        (F.col("table_name") == table) & F.col("operation").isin("UPDATE", "DELETE")
    )
    payload = ev.parse("record_data")
    df = df.withColumn("_p", payload)
    is_update = F.col("operation") == "UPDATE"
    old_img = F.when(is_update, ev.member(F.col("_p"), "before")).otherwise(F.col("_p"))
    new_img = F.when(is_update, ev.member(F.col("_p"), "after"))
    id_img = F.when(is_update, F.coalesce(ev.member(F.col("_p"), "after"), ev.member(F.col("_p"), "before"))).otherwise(F.col("_p"))
    df = df.select(
        F.col("id").alias("outbox_id"), "operation",
        ev.get(id_img, "id", "bigint").alias("record_id"),
        old_img.alias("_old"), new_img.alias("_new"),
    )
    parts = [
        df.select(
            "outbox_id", F.lit(f).alias("field"), "operation", "record_id",
            json_text(ev.member(F.col("_old"), f)).alias("old_value"),
            json_text(ev.member(F.col("_new"), f)).alias("new_value"),
        )
        for f in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_lookup(spark: SparkSession, folder: str, table: str = "users", id: int = 7) -> DataFrame:
    """Outbox rows of ``table`` whose payload refers to record ``id``.

    INSERT and DELETE payloads are the row itself; UPDATE payloads nest it in
    ``after`` and ``before``, and either may name the record.
    """
    from tidemark.functions import events as ev

    df = outbox(spark, folder).filter(F.col("table_name") == table)
    p = ev.parse("record_data")
    top = ev.get(p, "id", "bigint")
    after = ev.get(p, "after.id", "bigint")
    before = ev.get(p, "before.id", "bigint")
    refers = F.when(
        F.col("operation") == "UPDATE", F.coalesce(after == F.lit(id), F.lit(False)) | F.coalesce(before == F.lit(id), F.lit(False))
    ).otherwise(F.coalesce(top == F.lit(id), F.lit(False)))
    return df.agg(F.count_if(refers).cast("long").alias("events")).select(
        F.lit(table).alias("table_name"), F.lit(id).cast("long").alias("record_id"), "events"
    )


RECORD_LOOKUP_SQL = """
SELECT 'users' AS table_name, 7::BIGINT AS record_id, count(*) FILTER (WHERE
  CASE WHEN operation = 'UPDATE'
       THEN coalesce(TRY_CAST(json_extract(record_data, '$.after.id') AS BIGINT) = 7, false)
         OR coalesce(TRY_CAST(json_extract(record_data, '$.before.id') AS BIGINT) = 7, false)
       ELSE coalesce(TRY_CAST(json_extract(record_data, '$.id') AS BIGINT) = 7, false) END) AS events
FROM replication_queue WHERE table_name = 'users'
"""


def service_table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the outbox and the ledger, with the outbox payload volume in bytes."""
    q = outbox(spark, folder).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.sum(F.octet_length("record_data")).cast("long").alias("payload_bytes"),
    ).select(F.lit("replication_queue").alias("table_name"), "row_count", "payload_bytes")
    led = read_table(spark, folder, "processed_events").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    ).select(F.lit("processed_events").alias("table_name"), "row_count",
             F.lit(None).cast("long").alias("payload_bytes"))
    return q.unionByName(led)


SERVICE_TABLE_SIZES_SQL = """
SELECT 'replication_queue' AS table_name, count(*) AS row_count, sum(strlen(record_data)) AS payload_bytes
FROM replication_queue
UNION ALL
SELECT 'processed_events', count(*), NULL FROM processed_events
"""


def lag_summary(df: DataFrame, now) -> DataFrame:
    n = _now(now)
    p = pending(df)
    return p.agg(
        F.count(F.lit(1)).cast("long").alias("pending"),
        seconds_between(n, F.max("created_at")).alias("newest_lag_seconds"),
        seconds_between(n, F.min("created_at")).alias("oldest_lag_seconds"),
    )


def replication_lag(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Pending rows and the age of the newest and of the oldest of them, in seconds."""
    return lag_summary(outbox(spark, folder), now)


REPLICATION_LAG_SQL = """
SELECT count(*) AS pending,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(max(created_at))) / 1e6 AS newest_lag_seconds,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(min(created_at))) / 1e6 AS oldest_lag_seconds
FROM replication_queue WHERE published = false
"""


def alert_levels(metrics: DataFrame) -> DataFrame:
    """Alert level per metric row (``metric``, ``value``) by the documented thresholds."""
    m, v = F.col("metric"), F.col("value")
    level = (
        F.when(v.isNull(), "ok")
        .when((m == "replication_lag_seconds") & (v > LAG_CRITICAL_S), "critical")
        .when((m == "replication_lag_seconds") & (v > LAG_WARNING_S), "warning")
        .when((m == "backlog") & (v > BACKLOG_ALERT), "alert")
        .when((m == "consumer_lag") & (v > CONSUMER_LAG_ALERT), "alert")
        .when((m == "error_rate") & (v > ERROR_RATE_ALERT), "alert")
        .otherwise("ok")
    )
    return metrics.withColumn("level", level)


def health_alerts(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    """Replication metrics with their alert level: lag, backlog, consumer lag and error rate."""
    lag = lag_summary(outbox(spark, folder), now)
    msgs = read_table(spark, folder, "change_messages")
    clag = lag_per_topic(msgs, read_table(spark, folder, "consumer_offsets"), GROUP_ID).agg(
        F.sum("lag").cast("double").alias("consumer_lag")
    )
    counters = consume.consumer_counters(msgs, read_table(spark, folder, "processed_events"), OWN_SITE)
    metrics = (
        lag.select(
            F.stack(
                F.lit(2),
                F.lit("replication_lag_seconds"), F.col("newest_lag_seconds").cast("double"),
                F.lit("backlog"), F.col("pending").cast("double"),
            ).alias("metric", "value")
        )
        .unionByName(clag.select(F.lit("consumer_lag").alias("metric"),
                                 F.coalesce(F.col("consumer_lag"), F.lit(0.0)).alias("value")))
        .unionByName(counters.select(F.lit("error_rate").alias("metric"), F.col("error_rate").cast("double").alias("value")))
    )
    return alert_levels(metrics)
