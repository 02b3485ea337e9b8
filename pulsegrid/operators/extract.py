"""Typed feed rows from the responses of good pulls.

Each function takes the output of :func:`pulsegrid.operators.pulls.good_responses`
(or any parsed frame) and flattens it into one row per loadable item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.pulls import SKIPPED
from pulsegrid.schemas import SLEEP


def daily_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """(user_id, pulled_at, date, steps | resting_hr, response_id, position) for kept items."""
    value = "steps" if feed == "steps" else "resting_hr"
    return (
        parsed.select("user_id", "pulled_at", "response_id", F.inline("items"))
        .where(F.col("status") == "kept")
        .select("user_id", "pulled_at", "date", value, "response_id", "position")
    )


def skipped_items(parsed: DataFrame) -> DataFrame:
    """Items a good pull skips, with the reason: missing_date, missing_value or uncoercible."""
    return (
        parsed.select("response_id", "feed", "user_id", F.inline("items"))
        .where(F.col("status").isin(*SKIPPED))
        .select("response_id", "position", "feed", "user_id", F.col("status").alias("reason"))
    )


def sleep_rows(parsed: DataFrame) -> DataFrame:
    """(user_id, pulled_at, date = request_date, seven measures, response_id) per night."""
    return parsed.where(F.col("night").isNotNull()).select(
        "user_id", "pulled_at", F.col("request_date").alias("date"),
        *[F.col(f"night.{m}").alias(m) for m in SLEEP.measures],
        "response_id",
    )


def weight_rows(parsed: DataFrame) -> DataFrame:
    """(user_id, pulled_at, measured_at, weight_kg, grpid, attrib, category, response_id) per weight measure."""
    groups = (
        parsed.select("user_id", "pulled_at", "response_id", F.inline("groups"))
        .where(F.col("status") == "ok")
        .drop("status")
    )
    return (
        groups.select("user_id", "pulled_at", "response_id", "group_pos", "measured_at",
                      "grpid", "attrib", "category", F.inline("measures"))
        .where(F.col("status") == "kept")
        .select("user_id", "pulled_at", "measured_at", "weight_kg", "grpid", "attrib", "category",
                "response_id", "group_pos", "measure_pos")
    )


def feed_rows(parsed: DataFrame, feed: str) -> DataFrame:
    if feed in ("steps", "heart"):
        return daily_rows(parsed, feed)
    if feed == "sleep":
        return sleep_rows(parsed)
    return weight_rows(parsed)
