"""Capture jobs against a write-by-write model, and reports against their SQL statements."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tidemark.plans import capture, consumer, integrity, monitoring

REPLICATOR = "replicator_consumer"


def plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def stamp_model(folder):
    table = {r["id"]: {k: r[k] for k in ("id", "name", "email", "version", "updated_at")}
             for r in pq.read_table(f"{folder}/rep_users.parquet").to_pylist()}
    captured = []
    for w in sorted(pq.read_table(f"{folder}/user_writes.parquet").to_pylist(), key=lambda r: r["write_id"]):
        k, op, row = w["id"], w["operation"], table.get(w["id"])
        if op == "INSERT" and row is None:
            new = {"id": k, "name": w["name"], "email": w["email"],
                   "version": w["version"] if w["version"] is not None else 1,
                   "updated_at": w["updated_at"] if w["updated_at"] is not None else w["written_at"]}
            table[k] = new
            captured.append((w, op, None, new))
        elif op == "UPDATE" and row is not None:
            rep = w["writer"] == REPLICATOR
            new = {"id": k, "name": w["name"], "email": w["email"],
                   "version": w["version"] if rep and w["version"] is not None else (row["version"] or 0) + 1,
                   "updated_at": w["updated_at"] if rep and w["updated_at"] is not None else w["written_at"]}
            table[k] = new
            captured.append((w, op, row, new))
        elif op == "DELETE" and row is not None:
            del table[k]
            captured.append((w, op, row, None))
    return table, captured


@pytest.mark.parametrize("chunk_rows", [1 << 20, 7, 1])
def test_stamp_versions(spark, sf001, chunk_rows):
    want, _ = stamp_model(sf001)
    got = {r["id"]: r.asDict() for r in capture.stamp_versions(spark, sf001, chunk_rows=chunk_rows).collect()}
    assert {k: tuple(plain(x) for x in v.values()) for k, v in got.items()} == \
        {k: tuple(plain(v[c]) for c in ("id", "name", "email", "version", "updated_at")) for k, v in want.items()}


@pytest.mark.parametrize("chunk_rows", [1 << 20, 5])
def test_capture_user_writes_skips_replicator(spark, sf001, chunk_rows):
    _, captured = stamp_model(sf001)
    want = {w["write_id"]: (op, (new or old)["version"]) for w, op, old, new in captured if w["writer"] != REPLICATOR}
    got = {r["write_id"]: (r["operation"], r["version"])
           for r in capture.capture_user_writes(spark, sf001, chunk_rows=chunk_rows).collect()}
    assert got == want


def test_capture_changes_images(spark, sf001):
    _, captured = stamp_model(sf001)
    got = {r["write_id"]: r for r in capture.capture_changes(spark, sf001).collect()}
    assert set(got) == {w["write_id"] for w, *_ in captured}
    for w, op, old, new in captured:
        r = got[w["write_id"]]
        for text, row in ((r["before_json"], old), (r["after_json"], new)):
            image = text and json.loads(text)
            if image and image["updated_at"]:
                image["updated_at"] = plain(dt.datetime.fromisoformat(image["updated_at"]))
            assert image == (row and {k: plain(v) for k, v in row.items()})


def test_snapshot_roundtrip_reports_only_version_conflicts(spark, sf001):
    problems = capture.capture_roundtrip_check(spark, sf001).collect()
    diffs = {r["id"]: r for r in capture.capture_snapshot_diff(spark, sf001).collect()}
    for p in problems:
        d = diffs[p["id"]]
        assert p["problem"] == "different" and d["operation"] == "UPDATE"
        assert d["after_version"] is None or d["before_version"] is None or d["after_version"] <= d["before_version"]


@pytest.mark.parametrize("name", ["backlog_summary", "queue_status", "stale_backlog", "stuck_events",
                                  "operation_distribution", "recent_activity", "event_rate", "latest_events",
                                  "latest_processed", "record_lookup", "service_table_sizes", "replication_lag"])
def test_reports_match_sql(spark, sf001, name):
    compare_with_sql(spark, sf001, getattr(monitoring, name), getattr(monitoring, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [
                                         
                                         (integrity, "check_foreign_keys")])
def test_outbox_jobs_match_sql(spark, sf001, module, name):
    compare_with_sql(spark, sf001, getattr(module, name), getattr(module, name.upper() + "_SQL"))


def compare_with_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    want = sorted((tuple(plain(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(plain(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    assert got == want


def test_consumer_counters_add_up(spark, sf001):
    r = consumer.consumer_counters(spark, sf001).collect()[0]
    assert r["processed"] + r["skipped"] + r["failed"] == r["total"]
