"""Repair jobs and as-of lookups against models that handle one event at a time."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from tests import event_model as M
from tests.test_apply_tables import plain, rows, stored
from tests.test_retries_and_tables import final_tables
from tidemark.model import REGISTRY, USERS
from tidemark.plans import as_of, repair, replica


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def key_text(event):
    return "-".join(map(str, M.key_of(event, REGISTRY[event["table_name"]].key)))


@pytest.mark.parametrize("chunk_rows", [1 << 20, 7])
def test_missing_changes_match_model(spark, folder, chunk_rows):
    lives, carried = {}, {}
    for event in M.accepted(rows(folder, "change_messages") + rows(folder, "busy_messages")):
        if event["table_name"] == "products":
            continue
        row = event["table_name"], key_text(event)
        carried.setdefault((*row, lives.setdefault(row, 1)), set()).add(event["version"])
        lives[row] += event["operation"] == "DELETE"
    want = set()
    for life, versions in carried.items():
        known = sorted(v for v in versions if v >= 1)
        want |= {(*life, a + 1, b - 1, b - a - 1) for a, b in zip(known, known[1:]) if b - a > 1}
    found = [tuple(r) for r in repair.missing_changes(spark, folder, chunk_rows).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_passed_over_events_match_model(spark, folder, scratch_dir):
    reached = {(o["topic"], o["partition"]): o["committed_offset"] for o in rows(folder, "consumer_offsets") if o["group_id"] == "replicator_contour_b"}
    ledger = {e["event_id"] for e in rows(folder, "processed_events")}
    below = [m for m in rows(folder, "change_messages") if m["offset"] < reached.get((m["topic"], m["partition"]), 0)]
    lost = [e for e in M.accepted(below) if e["site"] != "contour_b" and e["event_id"] not in ledger]
    decisions = []
    tables = final_tables(folder, lost, decisions)
    want = {(d["event_id"], d["offset"], d["outcome"]) for d in decisions}

    location = f"{scratch_dir}/replica"
    found = repair.recover_passed_over_events(spark, folder, location=location).collect()
    assert want and len(found) == len(want) and {(r.event_id, r.offset, r.outcome) for r in found} == want
    users = {r.id: r.version for r in spark.read.parquet(f"{location}/gen=0/users").collect()}
    assert users == {key[0]: row["version"] for key, row in tables["users"].items()}
    recorded = {r.event_id for r in spark.read.parquet(f"{location}/gen=0/processed_events").collect()}
    assert recorded == ledger | {e["event_id"] for e in lost}
    assert repair.recover_passed_over_events(spark, folder, location=location).count() == 0


def test_replay_after_ledger_cleanup_matches_model(spark, folder):
    cutoff = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)
    at = lambda e: e["processed_at"] and e["processed_at"].replace(tzinfo=e["processed_at"].tzinfo or dt.timezone.utc)
    forgotten = {e["event_id"] for e in rows(folder, "processed_events") if at(e) and at(e) < cutoff}
    events = M.accepted(rows(folder, "change_messages"))
    decisions = []
    for name, table in final_tables(folder, events).items():
        again = [e for e in events if e["table_name"] == name and e["event_id"] in forgotten]
        M.apply_log(table, again, REGISTRY[name].key, REGISTRY[name].columns, decisions=decisions)
    want = {(d["event_id"], d["offset"], d["outcome"], d["outcome"] in ("inserted", "updated", "deleted")) for d in decisions}
    found = repair.stale_ledger_replay(spark, folder).collect()
    assert want and len(found) == len(want) and {(r.event_id, r.offset, r.outcome, r.applied_again) for r in found} == want


def test_resync_sends_what_makes_the_sites_equal(spark, folder, scratch_dir):
    events = repair.resync_replica(spark, folder, f"{scratch_dir}/resync").collect()
    shown = lambda r: {**r, "version": r["version"] or 1}
    sites = {"contour_a": {}, "contour_b": {}}
    for r in replica.replicate_two_way(spark, folder).collect():
        sites[r.site][r.id] = shown({k: v for k, v in r.asDict().items() if k != "site"})
    right, other = sites["contour_a"], sites["contour_b"]
    differ = {i for i in right | other if right.get(i) != other.get(i)}
    assert differ and {e.id for e in events} == differ
    for e in sorted(events, key=lambda e: (e.id, e.step)):
        row = {c: e[c] for c in USERS.column_names}
        if e.operation == "DELETE":
            assert other.pop(e.id) == row
        else:
            assert (e.id in other) == (e.operation == "UPDATE") and row["version"] > other.get(e.id, {"version": 0})["version"]
            other[e.id] = row
    assert other == right
    assert {r.id: shown(r.asDict()) for r in spark.read.parquet(f"{scratch_dir}/resync/users").collect()} == right
    assert spark.read.parquet(f"{scratch_dir}/resync/differences").count() == 0

    # The messages say the same to a consumer.
    sent = spark.read.parquet(f"{scratch_dir}/resync/topics").orderBy("outbox_id").collect()
    told = [M.decode({**m.asDict(), "partition": 0, "offset": m.outbox_id}) for m in sent]
    assert [(e["key_id"], e["operation"]) for e in told] == [(e.id, e.operation) for e in sorted(events, key=lambda e: (e.id, e.step))]
    assert all(plain(M.parse_time(e["after"]["updated_at"])) == right[e["key_id"]]["updated_at"] for e in told if e["after"])


@pytest.mark.parametrize("chunk", [as_of.DAY, 60_000_000])
def test_orders_with_user_as_of_match_model(spark, folder, chunk):
    events = M.accepted(rows(folder, "change_messages"))
    users = {}
    for e in sorted((e for e in events if e["table_name"] == "users" and e["ts"]), key=lambda e: (e["ts"], e["offset"], e["topic"], e["partition"])):
        states = users.setdefault(e["key_id"], [])
        if e["operation"] == "DELETE":
            states.append((e["ts"], None))
            continue
        before = states[-1][1] if states and states[-1][1] else (None, None)
        carried = [M.convert(e["after"][c], "string") if c in e["after"] else old for c, old in zip(("name", "email"), before)]
        states.append((e["ts"], tuple(carried)))
    want = {}
    for e in events:
        if e["table_name"] == "orders" and e["operation"] != "DELETE":
            value = lambda c: M.convert(e["after"].get(c), dict(REGISTRY["orders"].columns)[c])
            past = [s for t, s in users.get(value("user_id"), []) if e["ts"] and t <= e["ts"]]
            user = past[-1] if past else None
            want[e["event_id"]] = (e["key_id"], plain(e["ts"]), value("status"), value("total"), value("user_id"), user is not None, *(user or (None, None)))
    found = as_of.orders_with_user_as_of(spark, folder, chunk).collect()
    assert len(found) == len(want) and {r[0]: tuple(r)[1:] for r in found} == want
    assert len({r.user_known for r in found}) == 2


@pytest.mark.parametrize("chunk", [as_of.DAY, 600_000_000])
def test_broken_reference_periods_match_model(spark, folder, chunk):
    tables = {name: stored(folder, f"rep_{name}", ("id",)) for name in ("users", "orders")}
    count, since, want = {}, {}, set()
    for row in tables["orders"].values():
        count[row["user_id"]] = count.get(row["user_id"], 0) + 1

    def look(user, at):
        missing = user is not None and (user,) not in tables["users"] and count.get(user, 0) > 0
        if missing:
            start, peak = since.get(user, (at, 0))
            since[user] = start, max(peak, count[user])
        elif user in since:
            start, peak = since.pop(user)
            want.add((user, start, at, peak))

    for user in list(count):
        look(user, None)
    events = [e for e in M.accepted(rows(folder, "change_messages")) if e["table_name"] in tables]
    for at, together in groupby(sorted(events, key=lambda e: e["arrived_at"]), key=lambda e: e["arrived_at"]):
        touched = set()
        for e in together:
            table, key = tables[e["table_name"]], (e["key_id"],)
            before = table.pop(key, None)
            after = M.apply_log({key: before} if before else {}, [e], ("id",), REGISTRY[e["table_name"]].columns)
            table.update(after)
            if e["table_name"] == "users":
                touched.add(e["key_id"])
                continue
            for row, by in ((before, -1), (after.get(key), 1)):
                if row:
                    count[row["user_id"]] = count.get(row["user_id"], 0) + by
                    touched.add(row["user_id"])
        for user in touched:
            look(user, plain(at))
    want |= {(user, start, None, peak) for user, (start, peak) in since.items()}
    found = [tuple(r) for r in as_of.broken_reference_periods(spark, folder, chunk).collect()]
    assert want and len(found) == len(want) and set(found) == want
