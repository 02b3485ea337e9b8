"""Declared schemas of the landing table and the four feed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("pulled_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("tracker_account", T.StringType()),
        T.StructField("scale_account", T.LongType()),
        T.StructField("tz", T.StringType()),
        T.StructField("enrolled_at", T.TimestampType()),
    ]
)

PULL_KEY = ("user_id", "feed", "pulled_at")
FEEDS = ("steps", "heart", "sleep", "weight")


@dataclass(frozen=True)
class TableDef:
    """A stored feed table: declared columns, merge key and the column that picks its month."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    time_col: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def measures(self) -> list[str]:
        return [n for n in self.names if n not in self.keys and n != "ingested_at"]


_I = T.IntegerType()

STEPS = TableDef(
    "steps",
    (("user_id", T.LongType()), ("date", T.DateType()), ("steps", T.LongType()),
     ("ingested_at", T.TimestampType())),
    ("user_id", "date"),
    "date",
)
HEART = TableDef(
    "heart",
    (("user_id", T.LongType()), ("date", T.DateType()), ("resting_hr", _I),
     ("ingested_at", T.TimestampType())),
    ("user_id", "date"),
    "date",
)
SLEEP = TableDef(
    "sleep",
    (("user_id", T.LongType()), ("date", T.DateType()),
     ("minutes_asleep", _I), ("minutes_in_bed", _I), ("efficiency", _I),
     ("minutes_deep", _I), ("minutes_light", _I), ("minutes_rem", _I), ("minutes_wake", _I),
     ("ingested_at", T.TimestampType())),
    ("user_id", "date"),
    "date",
)
WEIGHT = TableDef(
    "weight",
    (("user_id", T.LongType()), ("measured_at", T.TimestampType()), ("weight_kg", T.DoubleType()),
     ("grpid", T.LongType()), ("attrib", _I), ("category", _I),
     ("ingested_at", T.TimestampType())),
    ("user_id", "measured_at"),
    "measured_at",
)

TABLES = {t.name: t for t in (STEPS, HEART, SLEEP, WEIGHT)}

# File names of the stored tables inside a data folder, by feed.
STORED_FILES = {
    "steps": "steps_daily",
    "heart": "heart_daily",
    "sleep": "sleep_daily",
    "weight": "weight_log",
}

DAILY_VIEW_COLUMNS = (
    "user_id", "date", "weight_kg", "steps", "resting_hr",
    "minutes_asleep", "minutes_deep", "minutes_rem", "minutes_light", "efficiency",
)

DAILY_VIEW = TableDef(
    "daily_health",
    (("user_id", T.LongType()), ("date", T.DateType()), ("weight_kg", T.DoubleType()),
     ("steps", T.LongType()), ("resting_hr", _I), ("minutes_asleep", _I), ("minutes_deep", _I),
     ("minutes_rem", _I), ("minutes_light", _I), ("efficiency", _I)),
    ("user_id", "date"),
    "date",
)

DEFAULT_ZONE = "Pacific/Auckland"
