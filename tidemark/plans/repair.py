"""Finding and mending what replication lost: gaps in versions, events passed over, drifted tables, stale ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import USERS
from tidemark.operators import capture as cap
from tidemark.operators import consume
from tidemark.operators import publish as pub
from tidemark.operators.apply import DEFAULT_CHUNK_ROWS, apply_changes
from tidemark.operators.combined import COMBINED, combine, combined_changes
from tidemark.operators.scan import Running, chunked_scan
from tidemark.plans.consumer import GROUP_ID, OWN_SITE
from tidemark.plans.consumer_batch import commit, committed_batches, consume_batch, initial_state, load_generation
from tidemark.plans.outbox import DATABASE, NOW, SITE, write_topics
from tidemark.plans.replica import accepted_events, two_way_tables
from tidemark.sources.tables import as_utc, checkpointed, read_table, use_utc, work_path

VERSIONED = ("users", "orders", "order_items")


def version_gaps(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Runs of versions that no event of a row's life carries, though lower and higher ones came.

    ``events`` are accepted events, one per event id. A DELETE ends a life. Neither a busy row's events
    nor its versions are ever sorted in one task.
    """
    key = F.when(F.col("table_name") == "order_items", F.concat_ws("-", "order_id", "item_id")).otherwise(F.col("key_id").cast("string"))
    ended = (F.col("operation") == "DELETE").cast("long")
    seen = events.select("table_name", key.alias("key"), "offset", "topic", "partition", F.col("version").alias("v"), ended.alias("ended"))
    lives = chunked_scan(seen, ["table_name", "key"], "offset", [Running("lives", "sum", "ended")], chunk_rows, ("topic", "partition"))
    versions = lives.where("v >= 1").select("table_name", "key", (F.col("lives") + 1).alias("life"), "v").distinct()
    follows = chunked_scan(versions, ["table_name", "key", "life"], "v", [Running("before", "last", "v")], chunk_rows)
    return follows.where("v - before > 1").select(
        "table_name", "key", "life", (F.col("before") + 1).alias("first_version"), (F.col("v") - 1).alias("last_version"),
        (F.col("v") - F.col("before") - 1).alias("missing"),
    )


def missing_changes(spark: SparkSession, folder: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Changes that were made at a site but never arrived in readable form, by the gaps in each row's versions.

    Polled tables are left out: a poll sees only a row's newest version.
    """
    use_utc(spark)
    log = read_table(spark, folder, "change_messages").unionByName(read_table(spark, folder, "busy_messages"))
    valid = consume.validate_messages(log).where(F.col("reason").isNull() & F.col("table_name").isin(*VERSIONED))
    narrow = valid.select("event_id", "topic", "partition", "offset", "table_name", "operation", "key_id", "order_id", "item_id", "version")
    return version_gaps(consume.first_delivery(checkpointed(narrow)), chunk_rows)


def passed_over(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Valid messages below the position that the group has committed for their partition."""
    reached = offsets.where(F.col("group_id") == group_id).groupBy("topic", "partition").agg(F.max("committed_offset").alias("reached"))
    below = messages.join(reached, ["topic", "partition"]).where("offset < reached").select(*messages.columns)
    return consume.validate_messages(below).where("reason is null").select(*messages.columns)


def recover_passed_over_events(spark: SparkSession, folder: str, group_id: str = GROUP_ID, location: str | None = None) -> DataFrame:
    """Applies the events that the consumer committed past without recording them, and tells how each ended.

    The repaired tables and the ledger with the recovered events become the next generation of
    ``location``, by default a new folder. A second run there starts from that generation and finds nothing.
    """
    use_utc(spark)
    location = location or work_path(spark, "replica")
    done = committed_batches(spark, location)
    state = load_generation(spark, location, done[-1]) if done else initial_state(spark, folder)
    lost = passed_over(read_table(spark, folder, "change_messages"), read_table(spark, folder, "consumer_offsets"), group_id)
    result = consume_batch(state, lost, OWN_SITE)
    outcomes = checkpointed(
        result.decisions.select("event_id", "tie.topic", "tie.partition", F.col("seq").alias("offset"), "table_name", "outcome")
    )
    commit(spark, result, location, done[-1] + 1 if done else 0)
    return outcomes


def stale_ledger_replay(spark: SparkSession, folder: str, now: str = "2025-04-16 00:00:00", days: int = 30) -> DataFrame:
    """What happens if events arrive once more after the ledger has forgotten them.

    The replica has applied the whole log. Entries older than ``days`` are gone from its ledger, so their events
    are no longer recognized. Versions hold most of them back; a row that was deleted can return.
    """
    changes = checkpointed(combined_changes(accepted_events(read_table(use_utc(spark), folder, "change_messages"))))
    final = checkpointed(apply_changes(combine(initial_state(spark, folder).tables), changes, COMBINED).table)
    cutoff = F.lit(as_utc(now)) - F.make_dt_interval(days=F.lit(days))
    forgotten = read_table(spark, folder, "processed_events").where(F.col("processed_at") < cutoff)
    again = apply_changes(final, changes.join(forgotten, "event_id", "left_semi"), COMBINED).decisions
    return again.select(
        "event_id", F.col("seq").alias("offset"), "table_name", "operation", "outcome",
        F.col("outcome").isin("inserted", "updated", "deleted").alias("applied_again"),
    )


def differing_rows(right: DataFrame, other: DataFrame) -> DataFrame:
    """``id`` with the row ``a`` of the right table and ``b`` of the other, where they differ; a missing version counts as 1."""
    version = F.when(F.coalesce("version", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("version")).cast("long").alias("version")
    row = F.struct(*[version if c == "version" else F.col(c) for c in USERS.value_columns])
    both = right.select("id", row.alias("a")).join(other.select("id", row.alias("b")), "id", "full_outer")
    return both.where(~F.col("a").eqNullSafe(F.col("b")))


def repair_events(differing: DataFrame) -> DataFrame:
    """The events that make the other table equal to the right one, by ``step`` within each id.

    The other site skips an update whose version is not greater than its own, so such a row is deleted and inserted.
    """
    step = lambda n, operation: F.struct(F.lit(n).alias("step"), F.lit(operation).alias("operation"))
    steps = (
        F.when(F.col("b").isNull(), F.array(step(1, "INSERT")))
        .when(F.col("a").isNull(), F.array(step(1, "DELETE")))
        .when(F.col("a.version") > F.col("b.version"), F.array(step(1, "UPDATE")))
        .otherwise(F.array(step(1, "DELETE"), step(2, "INSERT")))
    )
    events = differing.select("id", "a", "b", F.inline(steps))
    return events.withColumn("row", F.when(F.col("operation") == "DELETE", F.col("b")).otherwise(F.col("a")))


def _messages(events: DataFrame) -> DataFrame:
    """Topic messages for repair events, numbered in order of id and step."""
    image = lambda side: F.when(F.col(side).isNotNull(), F.to_json(F.struct("id", f"{side}.*"), cap.JSON_OPTIONS))
    numbered = checkpointed(events.orderBy("id", "step").withColumn("change_id", F.monotonically_increasing_id()))
    changes = numbered.select("change_id", F.lit(USERS.name).alias("table_name"), "operation", image("b").alias("before_json"), image("a").alias("after_json"))
    rows = cap.outbox_rows(changes, "change_id", F.lit(as_utc(NOW)))
    return pub.messages(pub.route_events(pub.build_events(rows, SITE, DATABASE, as_utc(NOW))))


def resync_replica(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Makes the second site's users equal to the first site's, with events only for the rows that differ.

    ``location``, by default a new folder, receives the events under ``topics``, the repaired table under ``users``,
    and under ``differences`` the rows that still differ after the repair.
    """
    location = location or work_path(spark, "resync")
    both = checkpointed(two_way_tables(spark, folder))
    right, other = (both.where(F.col("site") == site).drop("site") for site in (SITE, OWN_SITE))
    events = checkpointed(repair_events(differing_rows(right, other)))
    write_topics(_messages(events), f"{location}/topics")

    images = [x for c in USERS.value_columns for x in (F.col(f"row.{c}").alias(f"a_{c}"), F.lit(True).alias(f"p_{c}"))]
    changes = events.select(
        "id", F.col("step").cast("long").alias("seq"), F.lit(0).alias("tie"), F.lit(None).cast("string").alias("event_id"),
        "operation", F.col("row.version").alias("v"), *images,
    )
    apply_changes(other, changes, USERS).table.write.parquet(f"{location}/users")
    differing_rows(right, spark.read.parquet(f"{location}/users")).write.parquet(f"{location}/differences")
    return events.select("id", "step", "operation", "row.*")
