"""The bucketed users replica against the one-event-at-a-time model, and which files a batch leaves alone."""

from __future__ import annotations

import os

import pytest

from tests import event_model as M
from tests.test_apply_tables import as_dicts, norm, rows, stored
from tidemark.model import USERS
from tidemark.plans import bucketed_replica as B
from tidemark.plans import consumer
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def users_after_next_batch(folder):
    start = {(r["topic"], r["partition"]): r["committed_offset"] for r in rows(folder, "consumer_offsets") if r["group_id"] == consumer.GROUP_ID}
    known = {r["event_id"] for r in rows(folder, "processed_events")}
    batch = [r for r in rows(folder, "change_messages") if r["topic"] == USERS.topic and r["offset"] >= start.get((r["topic"], r["partition"]), 0)]
    first = {}
    for event in sorted(filter(None, map(M.decode, batch)), key=lambda d: d["offset"]):
        if event["site"] != consumer.OWN_SITE and event["event_id"] not in known:
            first.setdefault(event["event_id"], event)
    valid = [d for d in first.values() if M.reason(d) is None and d["table_name"] == "users"]
    return M.apply_log(stored(folder, "rep_users", ("id",)), valid, ("id",), USERS.columns), valid


def files(location):
    found = [os.path.join(top, name) for top, _, names in os.walk(location) for name in names]
    return {path: (os.stat(path).st_mtime_ns, os.stat(path).st_size) for path in found}


@pytest.mark.parametrize("buckets", [1, 500])
def test_next_batch_matches_model_and_repeats_nothing(spark, folder, scratch_dir, buckets):
    want, _ = users_after_next_batch(folder)
    got = B.replica_bucket_merge(spark, folder, buckets, scratch_dir)
    assert norm(as_dicts(got, ("id",)), USERS.columns) == norm(want, USERS.columns)
    before = files(scratch_dir)
    again = B.replica_bucket_merge(spark, folder, buckets, scratch_dir)
    assert files(scratch_dir) == before and again.count() == len(want)


def test_only_touched_buckets_are_rewritten(spark, sf001, scratch_dir, monkeypatch):
    _, events = users_after_next_batch(sf001)
    messages, key = read_table(spark, sf001, "change_messages"), ("id",)
    users = read_table(spark, sf001, "rep_users").select(*USERS.column_names)
    ledger = read_table(spark, sf001, "processed_events").select("event_id", "table_name", "processed_at")
    first = B.create(users, ledger, scratch_dir, USERS, 1000, [])
    few = messages.join(spark.createDataFrame([(d["partition"], d["offset"]) for d in events[:5]], "partition int, offset long"), ["partition", "offset"])
    before = files(scratch_dir)

    def lost(*_):
        raise OSError("made up for the test: the batch ends before its manifest is written")

    with monkeypatch.context() as patched:
        patched.setattr(B, "publish", lost)
        with pytest.raises(OSError):
            B.merge_next(few, scratch_dir, USERS)
    assert B.newest(spark, scratch_dir) == first
    after = B.merge_next(few, scratch_dir, USERS)
    changed = {b for b in first.rows.keys() | after.rows.keys() if first.rows.get(b) != after.rows.get(b)}
    assert 0 < len(changed) <= 5 and files(scratch_dir).items() >= before.items()
    want = M.apply_log(stored(sf001, "rep_users", key), events[:5], key, USERS.columns)
    assert norm(as_dicts(B.read_rows(spark, scratch_dir, after, USERS), key), USERS.columns) == norm(want, USERS.columns)
    assert B.read_ledger(spark, scratch_dir, after).count() == ledger.count() + 5
    assert {p[2] for p in after.positions} <= {d["offset"] + 1 for d in events[:5]}
