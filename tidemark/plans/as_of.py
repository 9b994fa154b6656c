"""What other tables held at the moment of a change, and how long references had no row to point at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ORDERS, USERS
from tidemark.operators.apply import apply_changes
from tidemark.operators.combined import COMBINED, combine, combined_changes
from tidemark.operators.scan import Running, chunked_scan
from tidemark.plans.replica import accepted_events, stored_table
from tidemark.sources.tables import checkpointed, read_table, use_utc

DAY = 86_400_000_000  # in microseconds


def orders_with_user_as_of(spark: SparkSession, folder: str, chunk: int = DAY) -> DataFrame:
    """Each change of an order with its user's name and e-mail at that time, for audits and disputes.

    Order changes and the events of their users are put in one order of time, along which each
    change takes the last name and e-mail since the user's last deletion. ``chunk`` is the
    time span, in microseconds, of a user that one task handles at most.
    """
    accepted = accepted_events(read_table(use_utc(spark), folder, "change_messages")).where("table_name in ('users', 'orders')")
    changes = checkpointed(combined_changes(accepted))
    wanted = changes.where("table_name = 'orders' and operation in ('INSERT', 'UPDATE')").select(
        "event_id", F.col("key_1").alias("order_id"), F.col("ts").alias("changed_at"), F.col("a_status").alias("status"),
        F.col("a_total").alias("total"), F.col("a_user_id").alias("user_id"),
    )
    set_to = lambda c: F.when(F.col(f"p_{c}") & (F.col("operation") != "DELETE"), F.struct(F.col(f"a_{c}").alias("value"))).alias(f"set_{c}")
    users = changes.where("table_name = 'users' and ts is not null").select(
        F.col("key_1").alias("user_id"), F.unix_micros("ts").alias("at"), F.struct("seq", "tie").alias("tie"),
        (F.col("operation") == "DELETE").cast("long").alias("ended"),
        F.when(F.col("operation") != "DELETE", F.lit(True)).alias("written"), set_to("name"), set_to("email"),
    )
    # At equal times, events of users come first.
    dated = F.col("user_id").isNotNull() & F.col("changed_at").isNotNull()
    asked = wanted.where(dated).withColumns({"at": F.unix_micros("changed_at"), "asked": F.lit(1)})
    line = users.withColumn("asked", F.lit(0)).unionByName(asked, allowMissingColumns=True)
    lives = chunked_scan(line, ["user_id"], "at", [Running("life", "sum", "ended")], chunk, ("asked", "tie", "event_id"))
    last = [Running("known", "last", "written"), Running("name", "last", "set_name"), Running("email", "last", "set_email")]
    found = chunked_scan(lives, ["user_id", "life"], "at", last, chunk, ("asked", "tie", "event_id")).where("asked = 1")
    found = found.select(*wanted.columns, F.coalesce("known", F.lit(False)).alias("user_known"), F.col("name.value").alias("name"), F.col("email.value").alias("email"))
    return found.unionByName(wanted.where(~dated).withColumn("user_known", F.lit(False)), allowMissingColumns=True)


BEFORE = -1  # the time of what was there before the first event, in microseconds since 1970


def reference_counts(spark: SparkSession, folder: str, chunk: int) -> DataFrame:
    """By how much the users rows (``users``) and orders (``orders``) of each ``user_id`` change in number ``at`` each moment."""
    accepted = accepted_events(read_table(spark, folder, "change_messages")).where("table_name in ('users', 'orders')")
    changes = checkpointed(combined_changes(accepted, "arrived_at"))
    in_time = changes.withColumns({"tie": F.struct("seq", "tie"), "seq": F.unix_micros("arrived_at")})
    users, orders = stored_table(spark, folder, USERS), stored_table(spark, folder, ORDERS)
    applied = apply_changes(combine({"users": users, "orders": orders}), in_time, COMBINED, chunk_rows=chunk).frame
    effects = checkpointed(
        applied.where("outcome in ('inserted', 'updated', 'deleted')").select(
            "table_name", "key_1", "seg", F.col("seq").alias("at"), "tie", "outcome",
            F.when(F.col("applied") & F.col("p_user_id"), F.struct(F.col("a_user_id").alias("id"))).alias("refers"),
        )
    )
    one, none = F.lit(1), F.lit(0)
    step = F.when(F.col("outcome") == "inserted", 1).otherwise(-1)
    came = effects.where("table_name = 'users' and outcome <> 'updated'").select(F.col("key_1").alias("user_id"), "at", step.alias("users"), none.alias("orders"))
    there = users.select(F.col("id").alias("user_id"), F.lit(BEFORE).cast("long").alias("at"), one.alias("users"), none.alias("orders"))

    first = orders.select(
        F.col("id").alias("key_1"), F.lit(0).cast("long").alias("seg"), F.lit(BEFORE).cast("long").alias("at"),
        F.lit("inserted").alias("outcome"), F.struct(F.col("user_id").alias("id")).alias("refers"),
    )
    line = effects.where("table_name = 'orders'").drop("table_name").unionByName(first, allowMissingColumns=True)
    kept = [Running("was", "last", "refers"), Running("now", "last", "refers", inclusive=True)]
    moved = chunked_scan(line, ["key_1", "seg"], "at", kept, chunk, ("tie",))
    change = lambda user, by: F.struct(user.alias("user_id"), F.lit(by).alias("orders"))
    left = change(F.col("was.id"), -1)
    joined = change(F.when(F.col("outcome") != "deleted", F.col("now.id")), 1)
    referred = moved.select("at", F.inline(F.array(left, joined))).select("user_id", "at", none.alias("users"), "orders")
    both = there.unionByName(came).unionByName(referred).where("user_id is not null")
    return both.groupBy("user_id", "at").agg(F.sum("users").alias("users"), F.sum("orders").alias("orders"))


def broken_reference_periods(spark: SparkSession, folder: str, chunk: int = DAY) -> DataFrame:
    """The periods in which orders referred to a user that the site did not have, since tables replicate independently.

    Events take effect when they arrive. Of changes at one moment only the joint result counts. ``from_at`` is null if
    the user was missing before the first event, ``to_at`` if it still is.
    """
    steps = reference_counts(use_utc(spark), folder, chunk).where("users <> 0 or orders <> 0")
    running = [Running("n_users", "sum", "users", inclusive=True), Running("n_orders", "sum", "orders", inclusive=True)]
    counted = chunked_scan(steps, ["user_id"], "at", running, chunk).withColumns(
        {"missing": F.expr("n_users = 0 and n_orders > 0"), "was_missing": F.expr("n_users - users = 0 and n_orders - orders > 0")}
    )
    turns = counted.where("missing or was_missing").withColumn("starts", F.expr("int(missing and not was_missing)"))
    periods = chunked_scan(turns, ["user_id"], "at", [Running("period", "sum", "starts", inclusive=True)], chunk)
    found = periods.groupBy("user_id", "period").agg(
        F.min("at").alias("first"), F.max(F.expr("if(missing, null, at)")).alias("last"), F.max(F.expr("if(missing, n_orders, null)")).alias("peak_orders")
    )
    return found.select("user_id", F.expr(f"timestamp_micros(nullif(first, {BEFORE}))").alias("from_at"), F.timestamp_micros("last").alias("to_at"), "peak_orders")
