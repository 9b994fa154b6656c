"""Capture of several tables and writers, and replication of all tables, against write-by-write models."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import event_model as M
from tests.test_apply_tables import plain, rows, stored
from tidemark.model import PRODUCTS, REGISTRY, REPLICATOR_WRITER
from tidemark.plans import site_replication as S

KEYS = {"users": ("user_id",), "orders": ("order_id",), "order_items": ("order_id", "item_id")}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def captured(folder):
    """Each captured write with its key and the row before and after it."""
    tables = {name: stored(folder, f"rep_{name}", REGISTRY[name].key) for name in KEYS}
    for w in sorted(rows(folder, "table_writes"), key=lambda w: (w["position"], w["writer_id"])):
        name, op = w["table_name"], w["operation"]
        if name not in KEYS or any(w[c] is None for c in KEYS[name]):
            continue
        key = tuple(w[c] for c in KEYS[name])
        old, spec, replicated = tables[name].pop(key, None), REGISTRY[name], w["application"] == REPLICATOR_WRITER
        new = dict(zip(spec.key, key)) | {c: w[c] for c in spec.value_columns if c in w}
        new["updated_at"] = w["updated_at"] if w["updated_at"] and (op == "INSERT" or replicated) else w["written_at"]
        if op == "INSERT" and old is None:
            new["version"] = 1 if w["version"] is None else w["version"]
        elif op == "UPDATE" and old is not None:
            new["version"] = w["version"] if replicated and w["version"] is not None else (old["version"] or 0) + 1
        elif op == "DELETE" and old is not None:
            new = None
        else:
            if old is not None:
                tables[name][key] = old
            continue
        if new:
            tables[name][key] = new
        if not replicated:
            yield w, key, old, new


def test_captured_writes_match_model(spark, folder, scratch_dir):
    want = {}
    for w, key, old, new in captured(folder):
        row = new or old
        want[w["writer_id"], w["position"]] = (w["table_name"], w["operation"], "-".join(map(str, key)), row["version"], plain(row["updated_at"]))
    found = S.outbox_ids_from_positions(spark, folder, f"{scratch_dir}/a").collect()
    assert {(r.writer_id, r.position): tuple(map(plain, r[3:])) for r in found} == want
    assert len(found) == len(want) == len({r.outbox_id for r in found})
    assert [r.outbox_id for r in sorted(found, key=lambda r: (r.position, r.writer_id))] == sorted(r.outbox_id for r in found)
    queue = {r.id: r for r in spark.read.parquet(f"{scratch_dir}/a/replication_queue").collect()}
    for w, _, old, new in captured(folder):
        payload = json.loads(queue[w["position"] * 1024 + w["writer_id"]].record_data)
        images = {"INSERT": [(payload, new)], "DELETE": [(payload, old)]}.get(w["operation"]) or [(payload["before"], old), (payload["after"], new)]
        for image, row in images:
            assert {c: v for c, v in image.items() if c != "updated_at"} == {c: row[c] for c in image if c != "updated_at"}


def test_writes_out_of_range_are_set_aside(spark, sf001, scratch_dir, tmp_path):
    table = pq.read_table(f"{sf001}/table_writes.parquet")
    for name in KEYS:
        (tmp_path / f"rep_{name}.parquet").symlink_to(f"{sf001}/rep_{name}.parquet")
    first = table.slice(0, 4).to_pylist()
    edges = [(1023, 1 << 52), (1024, 5), (-1, 5), (3, (1 << 52) + 1)]
    edited = [w | {"writer_id": writer, "position": position, "table_name": "users", "operation": "INSERT", "user_id": -5 - i, "application": None}
              for i, (w, (writer, position)) in enumerate(zip(first, edges))]
    pq.write_table(pa.Table.from_pylist(edited, table.schema), tmp_path / "table_writes.parquet")
    found = S.outbox_ids_from_positions(spark, str(tmp_path), f"{scratch_dir}/edge").collect()
    assert [(r.outbox_id, r.writer_id, r.position) for r in found] == [((1 << 62) + 1023, 1023, 1 << 52)]
    assert spark.read.parquet(f"{scratch_dir}/edge/set_aside").count() == 3


def test_all_tables_reach_the_other_site(spark, folder, scratch_dir):
    text = lambda row: {c: v.isoformat() if isinstance(v, dt.datetime) else v for c, v in row.items()}
    events = {name: [] for name in REGISTRY}
    for w, key, old, new in captured(folder):
        ids = {"key_id": key[0], "order_id": key[0], "item_id": key[-1]}
        events[w["table_name"]].append(ids | {"event_id": "", "offset": 0, "operation": w["operation"], "version": (new or old)["version"] or 0, "after": new and text(new)})
    products = {i: {r["id"]: r for r in rows(folder, "product_snapshots") if r["snapshot_id"] == i} for i in (1, 2)}
    since = M.parse_time(S.LAST_POLL)
    for row in products[2].values():
        if row["updated_at"] and row["updated_at"] > since:
            operation = "DELETE" if row["deleted_at"] else "UPDATE"
            events["products"].append({"key_id": row["id"], "event_id": "", "offset": 0, "operation": operation, "version": row["version"] or 0, "after": text(row)})
    want = set()
    for name, spec in REGISTRY.items():
        start = stored(folder, f"rep_{name}", spec.key) if name in KEYS else {(i,): {c: r[c] for c in PRODUCTS.column_names} for i, r in products[1].items()}
        for key, row in M.apply_log(start, events[name], spec.key, spec.columns).items():
            want.add((name, *((None, *key) if len(key) == 2 else (*key, None, None)), row["version"], plain(row["updated_at"])))
    found = S.replicate_all_tables(spark, folder, f"{scratch_dir}/all").collect()
    assert len(found) == len(want) and {tuple(map(plain, r)) for r in found} == want
