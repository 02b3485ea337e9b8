"""Brute-force Python statement of the feed rules, row by row, for testing the Spark jobs.

It reads the tables with pyarrow into plain dicts and applies each rule with
ordinary Python (json.loads, loops), sharing no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

WS = "[ \t\n\r\f\v]"
INT_TEXT = re.compile(rf"^{WS}*[+-]?[0-9]+{WS}*$")
NUM_TEXT = re.compile(rf"^{WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
I64 = (-(2 ** 63), 2 ** 63 - 1)
I32 = (-(2 ** 31), 2 ** 31 - 1)
UTC = dt.timezone.utc


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct_responses(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in load(folder, "responses"):
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def lenient(v, bounds):
    """(value, overflow) under the lenient integer rule."""
    lo, hi = bounds
    if v is None:
        return None, False
    if isinstance(v, bool):
        return int(v), False
    if isinstance(v, int):
        return (v, False) if lo <= v <= hi else (None, True)
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return None, True
        n = int(v)
        return (n, False) if lo <= n <= hi else (None, True)
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip(" \t\n\r\f\v"))
        return (n, False) if lo <= n <= hi else (None, True)
    return None, False


def iso_date(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


class Bad(Exception):
    pass


def daily_items(r, feed):
    """(failed, items) for a steps or heart response; items are (position, date, value, status)."""
    if r["http_status"] != 200:
        raise Bad("transport")
    p = parse(r["body"])
    if not isinstance(p, dict):
        raise Bad("content")
    key = "activities-steps" if feed == "steps" else "activities-heart"
    if key not in p:
        return []
    series = p[key]
    if not isinstance(series, list):
        raise Bad("content")
    out = []
    for i, it in enumerate(series):
        if not isinstance(it, dict):
            raise Bad("content")
        ds = it.get("dateTime")
        if feed == "steps":
            val = it.get("value")
            bounds = I64
        else:
            outer = it.get("value")
            if not outer:
                outer = {}
            if not isinstance(outer, dict):
                raise Bad("content")
            val = outer.get("restingHeartRate")
            bounds = I32
        if not ds:
            out.append((i, None, None, "missing_date"))
            continue
        if val is None:
            out.append((i, None, None, "missing_value"))
            continue
        n, ovf = lenient(val, bounds)
        if ovf:
            raise Bad("content")
        if n is None:
            out.append((i, None, None, "uncoercible"))
            continue
        d = iso_date(ds)
        if d is None:
            raise Bad("content")
        out.append((i, d, n, "kept"))
    return out


SLEEP_KEYS = ("totalMinutesAsleep", "totalTimeInBed", "efficiency")
STAGE_KEYS = ("deep", "light", "rem", "wake")


def sleep_night(r):
    if r["http_status"] != 200:
        raise Bad("transport")
    p = parse(r["body"])
    if not isinstance(p, dict):
        raise Bad("content")
    summary = p.get("summary") or {}
    if not isinstance(summary, dict):
        raise Bad("content")
    stages = summary.get("stages") or {}
    if not isinstance(stages, dict):
        raise Bad("content")
    raw = [summary.get(k) for k in SLEEP_KEYS] + [stages.get(k) for k in STAGE_KEYS]
    if raw[0] is None and raw[1] is None and raw[2] is None:
        return None
    vals = []
    for x in raw:
        n, ovf = lenient(x, I32)
        if ovf:
            raise Bad("content")
        vals.append(n)
    return vals


def weight_measures(r):
    """(n_groups, rows) where rows are (group_pos, measure_pos, measured_at, kg, grpid, attrib, category)."""
    if r["http_status"] is None or r["http_status"] >= 400:
        raise Bad("transport")
    p = parse(r["body"])
    if not isinstance(p, dict):
        raise Bad("content")
    st = p.get("status")
    if not (is_num(st) and st == 0):
        raise Bad("content")
    body = p.get("body")
    if not isinstance(body, dict):
        raise Bad("content")
    groups = body["measuregrps"] if "measuregrps" in body else []
    if not isinstance(groups, list):
        raise Bad("content")
    rows = []
    for gi, g in enumerate(groups):
        if not isinstance(g, dict):
            raise Bad("content")
        date = g.get("date")
        if not date:
            continue
        ms = g["measures"] if "measures" in g else []
        if not isinstance(ms, list):
            raise Bad("content")
        epoch, _ = lenient(date, I64)
        for mi, m in enumerate(ms):
            if not isinstance(m, dict):
                raise Bad("content")
            t = m.get("type")
            if not (is_num(t) and t == 1):
                continue
            val = m.get("value")
            if val is None:
                continue
            if not (is_num(val) or (isinstance(val, str) and NUM_TEXT.match(val))):
                raise Bad("content")
            if "unit" in m:
                u = m["unit"]
                if not (isinstance(u, int) and not isinstance(u, bool) and I32[0] <= u <= I32[1]):
                    raise Bad("content")
            else:
                u = 0
            if epoch is None:
                raise Bad("content")
            kg = float(val) * float(f"1e{u}")
            rows.append((gi, mi, dt.datetime.fromtimestamp(epoch, UTC), kg,
                         _int(g.get("grpid"), I64), _int(g.get("attrib"), I32), _int(g.get("category"), I32)))
    return len(groups), rows


def _int(v, bounds):
    return lenient(v, bounds)[0] if not isinstance(v, str) else lenient(v, bounds)[0]


def pulls(folder: str, feed: str):
    """{pull_key: {"failed": (transport, content), "responses": [...], "rows": [...], "groups": n}}."""
    out = {}
    for r in distinct_responses(folder):
        if r["feed"] != feed:
            continue
        key = (r["user_id"], r["pulled_at"])
        p = out.setdefault(key, {"transport": False, "content": False, "responses": [], "rows": [],
                                 "skipped": [], "groups": 0})
        p["responses"].append(r)
        try:
            if feed in ("steps", "heart"):
                for i, d, n, status in daily_items(r, feed):
                    if status == "kept":
                        p["rows"].append({"date": d, "value": n, "response_id": r["response_id"], "position": i})
                    else:
                        p["skipped"].append((r["response_id"], i, status))
            elif feed == "sleep":
                night = sleep_night(r)
                if night is not None:
                    p["rows"].append({"date": r["request_date"], "values": night})
            else:
                n, rows = weight_measures(r)
                p["groups"] += n
                for gi, mi, at, kg, grpid, attrib, category in rows:
                    p["rows"].append({"measured_at": at, "weight_kg": kg, "grpid": grpid,
                                      "attrib": attrib, "category": category})
        except Bad as exc:
            p["transport" if str(exc) == "transport" else "content"] = True
    return out


def good_pulls(folder: str, feed: str):
    return {k: v for k, v in pulls(folder, feed).items() if not (v["transport"] or v["content"])}


def table_row(feed, user, pulled_at, row):
    if feed == "steps":
        return (user, row["date"], row["value"], pulled_at)
    if feed == "heart":
        return (user, row["date"], row["value"], pulled_at)
    if feed == "sleep":
        return (user, row["date"], *row["values"], pulled_at)
    return (user, row["measured_at"], row["weight_kg"], row["grpid"], row["attrib"], row["category"], pulled_at)


def row_key(feed, row):
    return row["measured_at"] if feed == "weight" else row["date"]


def batch(folder: str, feed: str, per: str = "key"):
    """Table-shaped rows a load takes from the good pulls."""
    good = good_pulls(folder, feed)
    out = []
    if per == "key":
        newest = {}
        for (user, at), p in good.items():
            for row in p["rows"]:
                k = (user, row_key(feed, row))
                newest[k] = max(newest.get(k, at), at)
        for (user, at), p in good.items():
            for row in p["rows"]:
                if newest[(user, row_key(feed, row))] == at:
                    out.append(table_row(feed, user, at, row))
    else:
        latest = {}
        for (user, at) in good:
            latest[user] = max(latest.get(user, at), at)
        for (user, at), p in good.items():
            if latest[user] == at:
                out.extend(table_row(feed, user, at, row) for row in p["rows"])
    return out


STORED = {"steps": "steps_daily", "heart": "heart_daily", "sleep": "sleep_daily", "weight": "weight_log"}


def stored_rows(folder: str, feed: str):
    return [tuple(r.values()) for r in load(folder, STORED[feed])]


def upsert(stored, incoming):
    keys = {(r[0], r[1]) for r in incoming}
    kept = [r for r in stored if r[0] is None or r[1] is None or (r[0], r[1]) not in keys]
    return kept + list(incoming)


def load_table(folder: str, feed: str, per: str = "key", first_load: bool = False):
    b = batch(folder, feed, per)
    return upsert([] if first_load else stored_rows(folder, feed), b), b
