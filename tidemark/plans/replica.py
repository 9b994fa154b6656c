"""Replica jobs: what a site's tables hold after applying the change log.

Every job reads the topic messages (``change_messages``) and a stored table
from ``folder``, keeps the events that validation accepts, one per event id
(its first delivery), and applies them with :func:`apply_changes`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ORDER_ITEMS, ORDERS, PRODUCTS, REGISTRY, USERS, TableSpec
from tidemark.operators import consume
from tidemark.operators.apply import DEFAULT_CHUNK_ROWS, apply_changes, check_policy
from tidemark.operators.combined import COMBINED, combine, combined_changes, row_keys
from tidemark.operators.scan import Running, chunked_scan
from tidemark.sources.tables import checkpointed, read_table, use_utc

USERS_COLUMNS = USERS.column_names


def accepted_events(messages: DataFrame) -> DataFrame:
    """Valid events, one per event id: the delivery with the smallest offset."""
    valid = consume.validate_messages(messages).filter(F.col("reason").isNull())
    return consume.first_delivery(valid)


def stored_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """A site's stored copy of ``spec``; identical repeated rows count once."""
    df = read_table(spark, folder, f"rep_{spec.name}").select(*spec.column_names)
    return df if spec.key == ("id",) else df.dropDuplicates()


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def table_changes(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The accepted changes of one table, stored once: applying them reads them several times."""
    return checkpointed(consume.table_changes(accepted_events(read_table(spark, folder, "change_messages")), spec))


def users_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table_changes(spark, folder, USERS)


def apply_changelog(
    spark: SparkSession, folder: str, policy: str = "last_write_wins", chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """The users replica after the whole change log, as if applied one event at a time."""
    use_utc(spark)
    check_policy(policy)
    out = apply_changes(stored_table(spark, folder, USERS), users_changes(spark, folder), USERS, policy,
                        chunk_rows=chunk_rows)
    return out.table


def _users_only(spark: SparkSession, folder: str, operations: tuple[str, ...]) -> DataFrame:
    use_utc(spark)
    changes = users_changes(spark, folder).filter(F.col("operation").isin(*operations))
    return apply_changes(stored_table(spark, folder, USERS), changes, USERS).table


def apply_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Only INSERT events applied; an insert on a present key wins only with a higher version."""
    return _users_only(spark, folder, ("INSERT",))


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Only UPDATE events applied; an update of an absent key inserts it."""
    return _users_only(spark, folder, ("UPDATE",))


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Only DELETE events applied: every stored row whose id is deleted is removed."""
    use_utc(spark)
    deleted = users_changes(spark, folder).where("operation = 'DELETE'").select("id")
    return stored_table(spark, folder, USERS).join(deleted, "id", "left_anti")


def apply_partial_images(spark: SparkSession, folder: str) -> DataFrame:
    """UPDATE images merged member by member, for the keys that had updates and still exist.

    A member the image carries overwrites the stored value, an explicit null
    included; a member it lacks keeps the stored value. The version
    is that of the last applied event, whether or not its image carries one.
    """
    use_utc(spark)
    changes = users_changes(spark, folder).filter(F.col("operation") == "UPDATE")
    out = apply_changes(stored_table(spark, folder, USERS), changes, USERS)
    touched = changes.select("id").distinct()
    return out.table.join(touched, "id", "left_semi")


def resolve_conflicts_skip(spark: SparkSession, folder: str) -> DataFrame:
    """The users replica under the ``skip`` policy: an insert never overwrites a present row."""
    return apply_changelog(spark, folder, policy="skip")


def _decisions(spark: SparkSession, folder: str, policy: str) -> DataFrame:
    use_utc(spark)
    out = apply_changes(stored_table(spark, folder, USERS), users_changes(spark, folder), USERS, policy)
    return out.decisions


def resolve_conflicts_error(spark: SparkSession, folder: str, policy: str = "error") -> DataFrame:
    """The events that fail under the ``error`` policy, with the versions they met."""
    check_policy(policy)
    d = _decisions(spark, folder, policy).filter(F.col("outcome") == "failed")
    return d.select(
        "event_id", F.col("seq").alias("offset"), "id", "operation", "incoming_version", "existing_version"
    )


def apply_decisions(spark: SparkSession, folder: str, policy: str = "last_write_wins") -> DataFrame:
    """One decision per users event: inserted, updated, skipped, deleted or noop."""
    d = _decisions(spark, folder, policy)
    return d.select(
        "event_id", F.col("seq").alias("offset"), "id", "operation", "incoming_version", "existing_version",
        "outcome",
    )


def _items(spark: SparkSession, folder: str, ordering) -> DataFrame:
    use_utc(spark)
    changes = table_changes(spark, folder, ORDER_ITEMS)
    out = apply_changes(stored_table(spark, folder, ORDER_ITEMS), changes, ORDER_ITEMS, ordering=ordering)
    return out.table


def apply_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """The order_items replica, applied on its two-column key (order_id, item_id)."""
    return _items(spark, folder, "version")


def resolve_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The order_items replica where the later ``updated_at`` wins instead of the higher version."""
    return _items(spark, folder, "timestamp")


def newest_write_first(col: Callable[[str], Column]) -> Column:
    """A custom ordering: the later ``updated_at`` wins, then the higher version breaks ties."""
    return F.struct(col("updated_at").alias("t"), F.coalesce(col("version"), F.lit(0).cast("long")).alias("v"))


def resolve_custom_policy(
    spark: SparkSession, folder: str, ordering: Callable[[Callable[[str], Column]], Column] = newest_write_first
) -> DataFrame:
    """The users replica with a caller-supplied ordering in place of the version."""
    use_utc(spark)
    out = apply_changes(stored_table(spark, folder, USERS), users_changes(spark, folder), USERS,
                        ordering=ordering)
    return out.table


def apply_multi_table(spark: SparkSession, folder: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each event goes to the table it names; one plan applies all tables, and events of one never affect another."""
    use_utc(spark)
    tables = {spec.name: stored_table(spark, folder, spec) for spec in (USERS, ORDERS, ORDER_ITEMS)}
    tables["products"] = empty_table(spark, PRODUCTS)
    changes = checkpointed(combined_changes(accepted_events(read_table(spark, folder, "change_messages"))))
    table = apply_changes(combine(tables), changes, COMBINED, chunk_rows=chunk_rows).table
    return table.select("table_name", *row_keys(), "version", "updated_at")


def apply_polled_products(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's products replica built from the periodic topic, starting empty."""
    use_utc(spark)
    changes = table_changes(spark, folder, PRODUCTS)
    return apply_changes(empty_table(spark, PRODUCTS), changes, PRODUCTS).table


def replay_log(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """The users replica rebuilt from retained events alone, optionally up to an offset."""
    use_utc(spark)
    changes = users_changes(spark, folder)
    if upto is not None:
        changes = changes.filter(F.col("seq") <= upto)
    return apply_changes(empty_table(spark, USERS), changes, USERS).table


def row_history(spark: SparkSession, folder: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every state of each users row, from the offset that wrote it to the one that replaced or deleted it.

    The log is replayed from an empty table. Rows with ``from_offset <= o`` and a ``to_offset``
    that is null or above ``o`` are the table as it stood after offset ``o``.
    """
    use_utc(spark)
    applied = apply_changes(empty_table(spark, USERS), users_changes(spark, folder), USERS, chunk_rows=chunk_rows).frame
    carried = {f"_{c}": F.when(F.col("applied") & F.col(f"p_{c}"), F.struct(F.col(f"a_{c}").alias("v"))) for c in USERS.value_columns}
    carried["_version"] = F.when(F.col("applied"), F.struct(F.col("written_version").alias("v")))
    states = applied.where("outcome in ('inserted', 'updated', 'deleted')").select(
        "id", "seg", "seq", (-F.col("seq")).alias("back"), "applied", "ts", *[v.alias(c) for c, v in carried.items()]
    )
    states = chunked_scan(states, ["id"], "back", [Running("to_offset", "last", "seq")], chunk_rows)
    kept = [Running(f"now{c}", "last", c, inclusive=True) for c in carried]
    states = chunked_scan(states, ["id", "seg"], "seq", kept, chunk_rows).where("applied")
    return states.select(
        "id",
        *[F.col(f"now_{c}.v").cast(USERS.type_of(c)).alias(c) for c in USERS.value_columns],
        F.col("ts").alias("changed_at"),
        F.col("seq").alias("from_offset"),
        "to_offset",
    )


def two_way_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Both sites' users tables after each applies the events not made by itself."""
    use_utc(spark)
    stored = stored_table(spark, folder, USERS)
    changes = users_changes(spark, folder)
    parts = []
    for site in ("contour_a", "contour_b"):
        mine = consume.drop_own_events(changes, site)
        table = apply_changes(stored, mine, USERS).table
        parts.append(table.select(F.lit(site).alias("site"), *USERS_COLUMNS))
    return parts[0].unionByName(parts[1])


def replicate_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site and remaining id after two-way replication."""
    return two_way_tables(spark, folder)


def site_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The users ids on which the two sites disagree after two-way replication."""
    both = two_way_tables(spark, folder)
    a = both.filter(F.col("site") == "contour_a").drop("site").alias("a")
    b = both.filter(F.col("site") == "contour_b").drop("site").alias("b")
    j = a.join(b, F.col("a.id") == F.col("b.id"), "full_outer")
    in_a = F.col("a.id").isNotNull()
    in_b = F.col("b.id").isNotNull()
    same = F.lit(True)
    for c in ("name", "email", "version", "updated_at", "updated_by"):
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return j.filter(~(in_a & in_b & same)).select(
        F.coalesce(F.col("a.id"), F.col("b.id")).alias("id"),
        in_a.alias("in_a"),
        in_b.alias("in_b"),
        F.col("a.version").alias("version_a"),
        F.col("b.version").alias("version_b"),
    )


__all__ = [n for n in dir() if not n.startswith("_")] + ["REGISTRY"]
