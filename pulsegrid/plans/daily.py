"""Daily health views and local-date jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import local_date as to_local_date
from pulsegrid.functions.time import utc_date
from pulsegrid.functions.zones import resolve_zones
from pulsegrid.operators import daily as D
from pulsegrid.plans.common import members, stored


def daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's last weigh-in of each Pacific/Auckland day with that day's steps, heart rate and sleep."""
    return D.daily_health(
        stored(spark, data_dir, "weight"), stored(spark, data_dir, "steps"),
        stored(spark, data_dir, "heart"), stored(spark, data_dir, "sleep"),
    )


def daily_last_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last weigh-in of each member's local day, with the number of readings that day."""
    return D.last_per_day(stored(spark, data_dir, "weight")).select(
        "user_id", "date", "measured_at", "weight_kg", "readings")


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored weigh-in with its UTC and Pacific/Auckland calendar dates."""
    w = stored(spark, data_dir, "weight")
    return w.select(
        "user_id", "measured_at",
        utc_date(F.col("measured_at")).alias("utc_date"),
        to_local_date(F.col("measured_at")).alias("local_date"),
    ).withColumn("shifted", F.col("local_date") != F.col("utc_date"))


def resolve_member_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's entered zone resolved to a region zone name, Pacific/Auckland when invalid."""
    m = members(spark, data_dir)
    return resolve_zones(m.select("user_id", F.col("tz").alias("tz_raw")), "tz_raw").select(
        "user_id", "tz_raw", "zone", "defaulted")


def daily_health_member_tz(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily health view with each member's own zone deciding a weigh-in's local day."""
    zones = resolve_zones(members(spark, data_dir).select("user_id", "tz")).select("user_id", "zone")
    w = stored(spark, data_dir, "weight").join(zones, "user_id", "left")
    w = w.withColumn("zone", F.coalesce(F.col("zone"), F.lit("Pacific/Auckland")))
    return D.daily_health(
        w, stored(spark, data_dir, "steps"), stored(spark, data_dir, "heart"),
        stored(spark, data_dir, "sleep"), zone=F.col("zone"),
    )


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

LOCAL_DAY_SQL = "CAST(timezone('Pacific/Auckland', measured_at) AS DATE)"

DAILY_LAST_WEIGHT_SQL = f"""
SELECT user_id, {LOCAL_DAY_SQL} AS date, max(measured_at) AS measured_at,
       first(weight_kg ORDER BY measured_at DESC, grpid DESC NULLS LAST, weight_kg DESC) AS weight_kg,
       count(*) AS readings
FROM weight_log GROUP BY ALL
"""

DAILY_HEALTH_SQL = f"""
WITH w AS (
  SELECT user_id, {LOCAL_DAY_SQL} AS date,
         first(weight_kg ORDER BY measured_at DESC, grpid DESC NULLS LAST, weight_kg DESC) AS weight_kg
  FROM weight_log GROUP BY ALL
)
SELECT w.user_id, w.date, w.weight_kg, st.steps, h.resting_hr, sl.minutes_asleep, sl.minutes_deep,
       sl.minutes_rem, sl.minutes_light, sl.efficiency
FROM w
LEFT JOIN steps_daily st ON st.user_id = w.user_id AND st.date = w.date
LEFT JOIN sleep_daily sl ON sl.user_id = w.user_id AND sl.date = w.date
LEFT JOIN heart_daily h ON h.user_id = w.user_id AND h.date = w.date
ORDER BY w.date DESC, w.user_id
"""

LOCAL_DATE_SQL = f"""
SELECT user_id, measured_at, CAST(timezone('UTC', measured_at) AS DATE) AS utc_date,
       {LOCAL_DAY_SQL} AS local_date,
       {LOCAL_DAY_SQL} <> CAST(timezone('UTC', measured_at) AS DATE) AS shifted
FROM weight_log
"""
