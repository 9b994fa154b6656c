"""A replica table stored in buckets by key, of which a consumer's batch rewrites only those that it touches.

The store is a folder. Every batch writes the new contents of its buckets and its ledger
entries to a new subfolder, and then a manifest that names, for each bucket, the
subfolder with its current rows. The manifest also holds the positions up to which
topics were read. It appears in one step, so rows, ledger and positions change together
or not at all, and files of other buckets are never touched. What an interrupted
batch leaves behind is named by no manifest and thus never read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import USERS, TableSpec
from tidemark.operators import consume
from tidemark.operators.apply import apply_changes
from tidemark.plans.consumer import GROUP_ID, NOW, OWN_SITE, read_topics
from tidemark.plans.replica import stored_table
from tidemark.sources.tables import as_utc, checkpointed, file_system, read_table, use_utc, work_path


@dataclass(frozen=True)
class Manifest:
    """What a store holds after one batch; ``rows`` has the subfolder of each bucket that is not empty."""

    version: int
    buckets: int
    rows: dict[str, str] = field(default_factory=dict)
    ledgers: list[str] = field(default_factory=list)
    positions: list[list] = field(default_factory=list)


def bucket_of(spec: TableSpec, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*spec.key), F.lit(buckets)).cast("int")


def newest(spark: SparkSession, location: str) -> Manifest | None:
    """The manifest of the last batch that was stored completely."""
    fs, folder = file_system(spark, f"{location}/manifests")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = [int(name) for name in names if name.isdigit()]
    if not versions:
        return None
    return Manifest(**json.loads(spark.read.text(f"{location}/manifests/{max(versions)}", wholetext=True).first().value))


def publish(spark: SparkSession, location: str, manifest: Manifest) -> None:
    """Makes a batch visible; fails if another batch took the same version."""
    fs, draft = file_system(spark, f"{location}/manifests/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(json.dumps(vars(manifest)).encode())
    stream.close()
    _, final = file_system(spark, f"{location}/manifests/{manifest.version}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {manifest.version} of {location} was written by another batch")


def read_rows(spark: SparkSession, location: str, manifest: Manifest, spec: TableSpec, only: set[int] | None = None) -> DataFrame:
    """The stored table, or the rows of some of its buckets."""
    paths = [f"{location}/{folder}/rows/bucket={b}" for b, folder in manifest.rows.items() if only is None or int(b) in only]
    return spark.read.schema(spec.schema).parquet(*paths) if paths else spark.createDataFrame([], spec.schema)


def read_ledger(spark: SparkSession, location: str, manifest: Manifest) -> DataFrame:
    return spark.read.parquet(*[f"{location}/{folder}/ledger" for folder in manifest.ledgers])


def _store(table: DataFrame, ledger: DataFrame, location: str, spec: TableSpec, before: Manifest, touched: set[int], positions: list[list]) -> Manifest:
    """Writes the new contents of the touched buckets, then the manifest."""
    spark, folder = table.sparkSession, f"batch-{before.version + 1}-{uuid.uuid4().hex}"
    bucketed = table.withColumn("bucket", bucket_of(spec, before.buckets)).repartition("bucket")
    bucketed.write.partitionBy("bucket").parquet(f"{location}/{folder}/rows")
    ledger.write.parquet(f"{location}/{folder}/ledger")
    fs, rows = file_system(spark, f"{location}/{folder}/rows")
    written = {s.getPath().getName().removeprefix("bucket=") for s in fs.listStatus(rows) if s.isDirectory()}
    kept = {b: f for b, f in before.rows.items() if int(b) not in touched}
    after = replace(
        before, version=before.version + 1, rows=kept | {b: folder for b in written}, ledgers=[*before.ledgers, folder], positions=positions
    )
    publish(spark, location, after)
    return after


def create(table: DataFrame, ledger: DataFrame, location: str, spec: TableSpec, buckets: int, positions: list[list]) -> Manifest:
    """Starts a store with a table, its ledger and the positions ``[topic, partition, next offset]`` to read from."""
    return _store(table, ledger, location, spec, Manifest(0, buckets), set(range(buckets)), positions)


def merge_next(messages: DataFrame, location: str, spec: TableSpec, site: str = OWN_SITE, now: str = NOW) -> Manifest:
    """Applies the messages of the table's topic that lie beyond the stored positions.

    Own events and events in the ledger are dropped, and invalid ones change nothing. Without
    new messages nothing is written.
    """
    spark = messages.sparkSession
    before = newest(spark, location)
    positions = spark.createDataFrame(
        [(GROUP_ID, *p) for p in before.positions], "group_id string, topic string, partition int, committed_offset long"
    )
    batch = read_topics(messages, positions, (spec.topic,))
    ends = batch.groupBy("topic", "partition").agg(F.max("offset") + 1).collect()
    if not ends:
        return before
    events = consume.drop_own_events(consume.validate_messages(batch).where("decoded"), site)
    fresh = consume.dedupe_events(events, read_ledger(spark, location, before)).where("reason is null")
    fresh = checkpointed(fresh.where(F.col("table_name") == spec.name).drop("key", "value"))
    changes = consume.table_changes(fresh, spec)
    touched = {row[0] for row in changes.select(bucket_of(spec, before.buckets)).distinct().collect()}
    table = apply_changes(read_rows(spark, location, before, spec, touched), changes, spec).table
    reached = {(t, p): n for t, p, n in before.positions} | {(t, p): n for t, p, n in ends}
    entries = consume.ledger_entries(fresh, F.lit(as_utc(now)))
    return _store(table, entries, location, spec, before, touched, [[*where, n] for where, n in reached.items()])


def replica_bucket_merge(spark: SparkSession, folder: str, buckets: int = 64, location: str | None = None) -> DataFrame:
    """The users replica after a consumer's next batch, read back from its buckets.

    A new store starts with the stored users, the ledger and the consumer group's committed
    positions. An existing one goes on from where it is.
    """
    use_utc(spark)
    location = location or work_path(spark, "users")
    if not newest(spark, location):
        committed = read_table(spark, folder, "consumer_offsets").where((F.col("group_id") == GROUP_ID) & (F.col("topic") == USERS.topic))
        positions = committed.groupBy("topic", "partition").agg(F.max("committed_offset")).collect()
        ledger = read_table(spark, folder, "processed_events").select("event_id", "table_name", "processed_at")
        create(stored_table(spark, folder, USERS), ledger, location, USERS, buckets, [list(p) for p in positions])
    after = merge_next(read_table(spark, folder, "change_messages"), location, USERS)
    return read_rows(spark, location, after, USERS)
