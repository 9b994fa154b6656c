"""Mixed streams over all tables, and retries during outages, against the one-event-at-a-time model."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import event_model as M
from tests.test_apply_tables import plain, rows, stored
from tidemark.model import REGISTRY
from tidemark.plans import replica

STORED = {"users": ("id",), "orders": ("id",), "order_items": ("order_id", "item_id")}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def final_tables(folder, events, decisions=None):
    out = {}
    for name, spec in REGISTRY.items():
        before = stored(folder, f"rep_{name}", STORED[name]) if name in STORED else {}
        own = [d for d in events if d["table_name"] == name]
        out[name] = M.apply_log(before, own, spec.key, spec.columns, decisions=decisions)
    return out


@pytest.mark.parametrize("chunk_rows", [1 << 20, 5])
def test_mixed_stream_matches_model(spark, folder, chunk_rows):
    want = set()
    for name, table in final_tables(folder, M.accepted(rows(folder, "change_messages"))).items():
        for key, row in table.items():
            keys = (None, *key) if len(key) == 2 else (*key, None, None)
            want.add((name, *keys, row["version"], plain(row["updated_at"])))
    got = replica.apply_multi_table(spark, folder, chunk_rows).collect()
    assert len(got) == len(want) and {tuple(map(plain, r)) for r in got} == want


def attempts(event, outages):
    """Attempts made, the time of the last one and whether it succeeded."""
    at, wait = event["arrived_at"], 1
    for attempt in range(1, 6):
        if not any(o["table_name"] in (None, event["table_name"]) and o["started_at"] <= at < o["ended_at"] for o in outages):
            return attempt, at, True
        if attempt < 5:
            at, wait = at + dt.timedelta(seconds=wait), min(2 * wait, 30)
    return 5, at, False
