"""A one-event-at-a-time model of decoding and applying change events.

Plain Python over collected rows, written independently of the Spark code so
that tests can compare the set-based jobs with the obvious loop.
"""

from __future__ import annotations

import datetime as dt
import json
import math

OPS = ("INSERT", "UPDATE", "DELETE")
TABLES = ("users", "orders", "order_items", "products")


def parse_time(value):
    if not isinstance(value, str):
        return None
    try:
        t = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def as_long(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float) and math.isfinite(value):
        return int(value)
    if isinstance(value, str):
        try:
            return int(value.strip())
        except ValueError:
            return None
    return None


def decode(row):
    """A message as a dict of event fields, or None when it does not decode."""
    try:
        e = json.loads(row["value"]) if row["value"] is not None else None
    except ValueError:
        return None
    if not isinstance(e, dict) or not isinstance(e.get("event_id"), str):
        return None
    after = e.get("after") if isinstance(e.get("after"), dict) else None
    before = e.get("before") if isinstance(e.get("before"), dict) else None
    image = after if after is not None else before
    ver = image.get("version") if image is not None else None
    if isinstance(ver, bool) or not isinstance(ver, (int, float)):
        version = 0
    else:
        version = int(ver)
    pk = e.get("primary_key") if isinstance(e.get("primary_key"), dict) else {}
    table = e.get("table") if isinstance(e.get("table"), str) else None
    src = e.get("source") if isinstance(e.get("source"), dict) else None
    items = table == "order_items"
    return {
        "topic": row["topic"], "partition": row["partition"], "offset": row["offset"],
        "arrived_at": row.get("arrived_at"),
        "event_id": e["event_id"], "ts": parse_time(e.get("timestamp")),
        "site": src.get("contour") if src is not None and isinstance(src.get("contour"), str) else None,
        "table_name": table, "operation": e.get("operation") if isinstance(e.get("operation"), str) else None,
        "key_id": None if items else as_long(pk.get("id")),
        "order_id": as_long(pk.get("order_id")) if items else None,
        "item_id": as_long(pk.get("item_id")) if items else None,
        "version": version, "after": after, "before": before,
    }


def reason(d):
    if d is None:
        return "malformed"
    if d["operation"] not in OPS:
        return "unknown_operation"
    if d["operation"] in ("INSERT", "UPDATE") and d["after"] is None:
        return "missing_after"
    if d["table_name"] not in TABLES:
        return "unregistered_table"
    if d["table_name"] == "order_items":
        if d["order_id"] is None or d["item_id"] is None:
            return "null_key"
    elif d["key_id"] is None:
        return "null_key"
    return None


def accepted(rows):
    """Valid events, one per event id (smallest offset, then topic, then partition)."""
    best = {}
    for r in rows:
        d = decode(r)
        if reason(d) is not None:
            continue
        k = (d["offset"], d["topic"], d["partition"])
        cur = best.get(d["event_id"])
        if cur is None or k < (cur["offset"], cur["topic"], cur["partition"]):
            best[d["event_id"]] = d
    return sorted(best.values(), key=lambda d: (d["offset"], d["topic"], d["partition"]))


def convert(value, type_):
    if value is None:
        return None
    if type_ == "long" or type_ == "int":
        return as_long(value) if not isinstance(value, str) or value.strip().lstrip("-").isdigit() else None
    if type_ == "double":
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(value)
        try:
            return float(value)
        except ValueError:
            return None
    if type_ == "timestamp":
        return parse_time(value)
    if type_ == "string":
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (dict, list)):
            return json.dumps(value, separators=(",", ":"))
        return str(value)
    raise ValueError(type_)


def key_of(d, key):
    if key == ("id",):
        return (d["key_id"],)
    return tuple(d[k] for k in key)


def apply_log(stored, events, key, columns, policy="last_write_wins", order="version",
              decisions=None):
    """Apply events one at a time. ``stored`` maps key tuples to row dicts."""
    table = {k: dict(v) for k, v in stored.items()}
    types = dict(columns)
    for d in events:
        k = key_of(d, key)
        row = table.get(k)
        op = d["operation"]
        v = d["version"]
        existing = None if row is None else row.get("version")
        if op == "DELETE":
            outcome = "deleted" if row is not None else "noop"
            table.pop(k, None)
        else:
            if row is None:
                outcome = "inserted"
                new = {c: None for c, _ in columns}
                for i, kc in enumerate(key):
                    new[kc] = k[i]
                base = new
            else:
                if op == "INSERT" and policy != "last_write_wins":
                    outcome = "failed" if policy == "error" else "skipped"
                else:
                    if order == "version":
                        wins = v > (row["version"] if row["version"] is not None else 0)
                    else:
                        inc = parse_time(d["after"].get("updated_at")) if "updated_at" in d["after"] else None
                        cur = row["updated_at"]
                        wins = inc is not None and (cur is None or inc > cur)
                    outcome = "updated" if wins else ("failed" if policy == "error" else "skipped")
                base = dict(row)
            if outcome in ("inserted", "updated"):
                for c, t in columns:
                    if c in key:
                        continue
                    if c == "version" and order == "timestamp" and outcome == "updated" and v == 0:
                        continue
                    if c == "version":
                        base[c] = 1 if (outcome == "inserted" and v == 0) else v
                    elif c in d["after"]:
                        base[c] = convert(d["after"][c], t)
                table[k] = base
        if decisions is not None:
            decisions.append({"event_id": d["event_id"], "offset": d["offset"], "key": k, "operation": op,
                              "incoming_version": v, "existing_version": existing, "outcome": outcome})
    return table
