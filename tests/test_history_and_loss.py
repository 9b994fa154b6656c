"""Row history and failover loss against row-by-row models, on the test tables."""

from __future__ import annotations

import json

import pytest

from tests import event_model as M
from tests.test_apply_tables import folder, norm, rows
from tidemark.model import USERS
from tidemark.plans import replica


@pytest.mark.parametrize("chunk_rows", [1 << 20, 3])
def test_history_holds_every_state(spark, folder, chunk_rows):
    events = [d for d in M.accepted(rows(folder, "change_messages")) if d["table_name"] == "users"]
    table, open_at, want = {}, {}, {}
    for event in events:
        decisions = []
        table = M.apply_log(table, [event], ("id",), USERS.columns, decisions=decisions)
        key, outcome = decisions[0]["key"], decisions[0]["outcome"]
        if outcome in ("inserted", "updated", "deleted"):
            if key in open_at:
                want[open_at.pop(key)][-1] = event["offset"]
            if outcome != "deleted":
                open_at[key] = (*key, event["offset"])
                want[open_at[key]] = [*norm({key: table[key]}, USERS.columns)[key], None]
    got = replica.row_history(spark, folder, chunk_rows=chunk_rows).collect()
    assert len(got) == len(want)
    assert {(r.id, r.from_offset): [*(r[c] for c, _ in USERS.columns), r.to_offset] for r in got} == want
