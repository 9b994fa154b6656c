"""Hand-made change logs covering every cell of the apply rules.

The events below are made up for the tests: one user key, a few versions.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.model import USERS
from tidemark.operators import consume
from tidemark.operators.apply import apply_changes
from tidemark.plans.replica import accepted_events

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def event(n, op, version=None, key=1, site="contour_a", after=True, event_id=None, **members):
    image = {"id": key, "name": f"name-{n}", "email": f"user{n}@example.test",
             "updated_at": (T0 + dt.timedelta(minutes=n)).isoformat()}
    if version is not None:
        image["version"] = version
    image.update(members)
    e = {"event_id": event_id or f"e-{n}", "timestamp": (T0 + dt.timedelta(minutes=n)).isoformat(),
         "source": {"contour": site, "database": "db"}, "table": "users", "operation": op,
         "primary_key": {"id": key}}
    if op == "DELETE":
        e["before"] = image
    elif after:
        e["after"] = image
    return json.dumps(e)


def messages(spark, values):
    rows = [("users_changes", "1", v, 0, i, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, key string, value string, partition int, offset long, "
                                       "arrived_at timestamp")


def stored(spark, version=None):
    rows = [] if version is None else [(1, "stored", "stored@example.test", version, T0, "contour_b")]
    return spark.createDataFrame(rows, USERS.schema)


def run(spark, stored_version, values, policy="last_write_wins", chunk_rows=1 << 20):
    changes = consume.table_changes(accepted_events(messages(spark, values)), USERS)
    out = apply_changes(stored(spark, stored_version), changes, USERS, policy, chunk_rows=chunk_rows)
    table = {r["id"]: r.asDict() for r in out.table.collect()}
    decisions = {r["event_id"]: r["outcome"] for r in out.decisions.collect()}
    return table, decisions


@pytest.mark.parametrize("chunk_rows", [1 << 20, 1])
def test_newer_version_wins(spark, chunk_rows):
    table, d = run(spark, 5, [event(1, "UPDATE", 10)], chunk_rows=chunk_rows)
    assert table[1]["version"] == 10 and d == {"e-1": "updated"}


def test_both_results_read_the_stored_decisions(spark):
    changes = consume.table_changes(accepted_events(messages(spark, [event(1, "UPDATE", 10)])), USERS)
    out = apply_changes(stored(spark, 5), changes, USERS, store=lambda decided: decided.where("operation = 'none'"))
    assert out.decisions.count() == 0 and [r.version for r in out.table.collect()] == [5]


def test_stale_update_loses(spark):
    table, d = run(spark, 6, [event(1, "UPDATE", 5)])
    assert table[1]["version"] == 6 and table[1]["name"] == "stored" and d == {"e-1": "skipped"}


def test_tie_keeps_stored_row(spark):
    table, _ = run(spark, 3, [event(1, "UPDATE", 3)])
    assert table[1]["name"] == "stored"


@pytest.mark.parametrize("chunk_rows", [1 << 20, 1])
def test_update_first_then_stale_insert(spark, chunk_rows):
    table, d = run(spark, None, [event(1, "UPDATE", 2), event(2, "INSERT", 1)], chunk_rows=chunk_rows)
    assert table[1]["version"] == 2 and d == {"e-1": "inserted", "e-2": "skipped"}


@pytest.mark.parametrize("policy,version,outcome", [("last_write_wins", 2, "updated"), ("skip", 1, "skipped"),
                                                    ("error", 1, "failed")])
def test_insert_conflict_by_policy(spark, policy, version, outcome):
    table, d = run(spark, 1, [event(1, "INSERT", 2)], policy)
    assert table[1]["version"] == version and d == {"e-1": outcome}


def test_update_under_skip_policy(spark):
    table, _ = run(spark, 1, [event(1, "UPDATE", 2)], "skip")
    assert table[1]["version"] == 2


def test_unknown_policy_refused(spark):
    with pytest.raises(ValueError):
        run(spark, 1, [event(1, "UPDATE", 2)], "newest")


def test_stale_delete_removes_row(spark):
    table, d = run(spark, 9, [event(1, "DELETE", 1)])
    assert table == {} and d == {"e-1": "deleted"}


@pytest.mark.parametrize("chunk_rows", [1 << 20, 1])
def test_resurrection_after_delete(spark, chunk_rows):
    table, d = run(spark, 9, [event(1, "DELETE", 9), event(2, "UPDATE", 2)], chunk_rows=chunk_rows)
    assert table[1]["version"] == 2 and d == {"e-1": "deleted", "e-2": "inserted"}


def test_absent_delete_is_noop(spark):
    table, d = run(spark, None, [event(1, "DELETE", 1)])
    assert table == {} and d == {"e-1": "noop"}


def test_redelivery_after_delete_changes_nothing(spark):
    first = event(1, "INSERT", 1)
    table, d = run(spark, None, [first, event(2, "DELETE", 1), first])
    assert table == {} and set(d) == {"e-1", "e-2"}


def test_partial_image_keeps_missing_and_writes_explicit_null(spark):
    value = json.loads(event(1, "UPDATE", 2))
    value["after"] = {"id": 1, "name": None, "version": 2}
    table, _ = run(spark, 1, [json.dumps(value)])
    row = table[1]
    assert row["name"] is None and row["email"] == "stored@example.test" and row["version"] == 2


def test_bad_input_is_rejected_and_later_events_apply(spark):
    truncated = event(1, "UPDATE", 5)[:40]
    values = [truncated, event(2, "TRUNCATE", 5), event(3, "INSERT", 5, after=False), event(4, "UPDATE", 7)]
    reasons = {r["offset"]: r["reason"] for r in consume.validate_events(messages(spark, values)).collect()}
    assert reasons == {0: "malformed", 1: "unknown_operation", 2: "missing_after", 3: None}
    table, _ = run(spark, 1, values)
    assert table[1]["version"] == 7


def test_version_rules(spark):
    values = [event(1, "UPDATE", "3", event_id="s"), event(2, "UPDATE", 2.9, event_id="f"),
              event(3, "UPDATE", -2.7, event_id="n"), event(4, "UPDATE", 9007199254740993, event_id="b"),
              event(5, "UPDATE", None, event_id="m")]
    got = {r["event_id"]: r["version"] for r in consume.decode_events(messages(spark, values)).collect()}
    assert got == {"s": 0, "f": 2, "n": -2, "b": 9007199254740993, "m": 0}


def test_own_site_events_are_dropped(spark):
    values = [event(1, "UPDATE", 2, site="contour_b"), event(2, "UPDATE", 3, site=""),
              event(3, "UPDATE", 4, site=None)]
    d = consume.decode_events(messages(spark, values))
    kept = {r["event_id"] for r in consume.drop_own_events(d, "contour_b").collect()}
    assert kept == {"e-2", "e-3"}
