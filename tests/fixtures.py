"""Small hand-built data folders for rule-by-rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
TS = pa.timestamp("us", tz="UTC")

SCHEMAS = {
    "responses": pa.schema([("response_id", pa.int64()), ("user_id", pa.int64()), ("feed", pa.string()),
                            ("pulled_at", TS), ("landed_at", TS), ("request_date", pa.date32()),
                            ("http_status", pa.int32()), ("body", pa.string())]),
    "members": pa.schema([("user_id", pa.int64()), ("tracker_account", pa.string()),
                          ("scale_account", pa.int64()), ("tz", pa.string()), ("enrolled_at", TS)]),
    "steps_daily": pa.schema([("user_id", pa.int64()), ("date", pa.date32()), ("steps", pa.int64()),
                              ("ingested_at", TS)]),
    "heart_daily": pa.schema([("user_id", pa.int64()), ("date", pa.date32()), ("resting_hr", pa.int32()),
                              ("ingested_at", TS)]),
    "sleep_daily": pa.schema([("user_id", pa.int64()), ("date", pa.date32())]
                             + [(c, pa.int32()) for c in ("minutes_asleep", "minutes_in_bed", "efficiency",
                                                           "minutes_deep", "minutes_light", "minutes_rem",
                                                           "minutes_wake")]
                             + [("ingested_at", TS)]),
    "weight_log": pa.schema([("user_id", pa.int64()), ("measured_at", TS), ("weight_kg", pa.float64()),
                             ("grpid", pa.int64()), ("attrib", pa.int32()), ("category", pa.int32()),
                             ("ingested_at", TS)]),
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def write_folder(folder: str, **tables: list[tuple]) -> str:
    """Write each named table (rows as tuples in schema order); missing tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")
    return folder


class Responses:
    """Builds landed responses with increasing ids."""

    def __init__(self):
        self.rows: list[tuple] = []

    def add(self, user, feed, pulled_at, body, status=200, request_date=None, landed_at=None, copies=1):
        rid = len(self.rows) + 1000
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        at = ts(pulled_at)
        row = (rid, user, feed, at, landed_at and ts(landed_at) or at + dt.timedelta(seconds=5),
               request_date and d(request_date), status, text)
        for _ in range(copies):
            self.rows.append(row)
        return rid
