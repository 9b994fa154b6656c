"""The set-based apply jobs against the one-event-at-a-time model, on the test tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import event_model as M
from tidemark.model import ORDER_ITEMS, USERS
from tidemark.plans import replica as R


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stored(folder, name, key):
    out = {}
    for r in rows(folder, name):
        out[tuple(r[k] for k in key)] = r
    return out


def as_dicts(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def plain(value):
    """Datetimes as naive UTC, the way a UTC Spark session returns them."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def norm(table, columns):
    return {k: tuple(plain(v.get(c)) for c, _ in columns) for k, v in table.items()}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def users_model(folder, policy="last_write_wins", ops=M.OPS, decisions=None):
    events = [d for d in M.accepted(rows(folder, "change_messages"))
              if d["table_name"] == "users" and d["operation"] in ops]
    return M.apply_log(stored(folder, "rep_users", ("id",)), events, ("id",), USERS.columns, policy,
                       decisions=decisions), events


@pytest.mark.parametrize("chunk_rows", [1 << 20, 3])
def test_changelog_matches_model(spark, folder, chunk_rows):
    expected, _ = users_model(folder)
    got = as_dicts(R.apply_changelog(spark, folder, chunk_rows=chunk_rows), ("id",))
    assert norm(got, USERS.columns) == norm(expected, USERS.columns)


@pytest.mark.parametrize("policy", ["skip"])
def test_skip_policy_matches_model(spark, folder, policy):
    expected, _ = users_model(folder, policy)
    got = as_dicts(R.resolve_conflicts_skip(spark, folder), ("id",))
    assert norm(got, USERS.columns) == norm(expected, USERS.columns)


def test_decisions_match_model(spark, folder):
    decisions = []
    users_model(folder, decisions=decisions)
    got = {r["event_id"]: (r["offset"], r["id"], r["outcome"], r["incoming_version"], r["existing_version"])
           for r in R.apply_decisions(spark, folder).collect()}
    want = {d["event_id"]: (d["offset"], d["key"][0], d["outcome"], d["incoming_version"], d["existing_version"])
            for d in decisions}
    assert got == want


def test_error_policy_failures(spark, folder):
    decisions = []
    users_model(folder, policy="error", decisions=decisions)
    want = {d["event_id"]: (d["offset"], d["key"][0], d["incoming_version"], d["existing_version"])
            for d in decisions if d["outcome"] == "failed"}
    got = {r["event_id"]: (r["offset"], r["id"], r["incoming_version"], r["existing_version"])
           for r in R.resolve_conflicts_error(spark, folder).collect()}
    assert got == want and want


@pytest.mark.parametrize("job,ops", [("apply_inserts", ("INSERT",)), ("apply_updates", ("UPDATE",)),
                                     ("apply_deletes", ("DELETE",))])
def test_single_operation_jobs(spark, folder, job, ops):
    expected, _ = users_model(folder, ops=ops)
    got = as_dicts(getattr(R, job)(spark, folder), ("id",))
    assert norm(got, USERS.columns) == norm(expected, USERS.columns)


def test_partial_images(spark, folder):
    expected, events = users_model(folder, ops=("UPDATE",))
    touched = {(d["key_id"],) for d in events}
    expected = {k: v for k, v in expected.items() if k in touched}
    got = as_dicts(R.apply_partial_images(spark, folder), ("id",))
    assert norm(got, USERS.columns) == norm(expected, USERS.columns)


@pytest.mark.parametrize("order,job", [("version", "apply_composite_key"), ("timestamp", "resolve_by_timestamp")])
def test_order_items(spark, folder, order, job):
    key = ("order_id", "item_id")
    events = [d for d in M.accepted(rows(folder, "change_messages")) if d["table_name"] == "order_items"]
    expected = M.apply_log(stored(folder, "rep_order_items", key), events, key, ORDER_ITEMS.columns, order=order)
    got = as_dicts(getattr(R, job)(spark, folder), key)
    assert norm(got, ORDER_ITEMS.columns) == norm(expected, ORDER_ITEMS.columns)


def test_replay_from_empty_matches_model(spark, sf001):
    events = [d for d in M.accepted(rows(sf001, "change_messages")) if d["table_name"] == "users"]
    upto = sorted(d["offset"] for d in events)[len(events) // 2]
    want = M.apply_log({}, [d for d in events if d["offset"] <= upto], ("id",), USERS.columns)
    got = as_dicts(R.replay_log(spark, sf001, upto=upto), ("id",))
    assert norm(got, USERS.columns) == norm(want, USERS.columns)
