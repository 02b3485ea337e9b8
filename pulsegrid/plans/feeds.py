"""Extraction and pull-level reports over the landed responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import variant as V
from pulsegrid.operators import extract as X
from pulsegrid.operators.merge import latest_pull_rows
from pulsegrid.operators.pulls import failed_pulls, good_responses, parse_feed
from pulsegrid.plans.common import responses
from pulsegrid.schemas import FEEDS, PULL_KEY, SLEEP
from pulsegrid.session import new_work_dir, with_writer_settings
from pulsegrid.sources.responses import dedupe


def good_parsed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return good_responses(parse_feed(responses(spark, data_dir), feed))


def extract_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily step rows of every good steps pull, before any merge."""
    return X.daily_rows(good_parsed(spark, data_dir, "steps"), "steps").select(
        "user_id", "pulled_at", "date", "steps")


def extract_heart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily resting heart rate rows of every good heart pull."""
    return X.daily_rows(good_parsed(spark, data_dir, "heart"), "heart").select(
        "user_id", "pulled_at", "date", "resting_hr")


def extract_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested day with sleep, for every good sleep pull."""
    return X.sleep_rows(good_parsed(spark, data_dir, "sleep")).select(
        "user_id", "pulled_at", "date", *SLEEP.measures)


def extract_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weight measure of every good weight pull."""
    return X.weight_rows(good_parsed(spark, data_dir, "weight")).select(
        "user_id", "pulled_at", "measured_at", "weight_kg", "grpid", "attrib", "category")


def all_failed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed pulls of all four feeds with the reason, one row per pull."""
    r = responses(spark, data_dir)
    return reduce(DataFrame.unionByName, [failed_pulls(parse_feed(r, f)) for f in FEEDS])


@with_writer_settings
def reject_failed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull to be voided whole, written to a rejects table and read back."""
    out = f"{new_work_dir(spark, 'rejects')}/rejects"
    all_failed_pulls(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "user_id", "feed", "pulled_at", "responses", "transport_failed", "content_failed")


@with_writer_settings
def dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and heart items that good pulls skip, quarantined with the reason."""
    r = responses(spark, data_dir)
    skipped = reduce(DataFrame.unionByName, [
        X.skipped_items(good_responses(parse_feed(r, f))) for f in ("steps", "heart")
    ])
    out = f"{new_work_dir(spark, 'dropped-items')}/quarantine"
    skipped.write.mode("overwrite").partitionBy("feed").parquet(out)
    return spark.read.parquet(out).select("response_id", "position", "feed", "user_id", "reason")


def latest_pull_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merge batch: for each (user_id, date), the rows of its newest good steps pull."""
    rows = extract_steps(spark, data_dir)
    return latest_pull_rows(rows, ["user_id", "date"]).select("user_id", "date", "steps", "pulled_at")


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object item of every steps body with its value coerced leniently (all statuses)."""
    r = V.with_json(dedupe(responses(spark, data_dir).where(F.col("feed") == "steps")))
    v = F.col("json")
    arr = V.as_array(V.get(v, '$["activities-steps"]'))
    items = r.select("response_id", V.is_object(v).alias("_obj"), arr.alias("_arr")).where(
        F.col("_obj") & F.col("_arr").isNotNull())
    exploded = items.select("response_id", F.posexplode("_arr").alias("position", "item"))
    return exploded.where(V.is_object(F.col("item"))).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        V.lenient_int(V.get(F.col("item"), "$.value"), "bigint")[0].alias("value"),
    )


def scale_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical value of every well-formed scale measure (all statuses and types)."""
    r = V.with_json(dedupe(responses(spark, data_dir).where(F.col("feed") == "weight")))
    v = F.col("json")
    grps = V.as_array(V.get(v, "$.body.measuregrps"))
    g = r.select("response_id", V.is_object(v).alias("_obj"), grps.alias("_grps")).where(
        F.col("_obj") & F.col("_grps").isNotNull()
    ).select("response_id", F.posexplode("_grps").alias("group_pos", "g"))
    ms = V.as_array(V.get(F.col("g"), "$.measures"))
    m = g.where(V.is_object(F.col("g")) & ms.isNotNull()).select(
        "response_id", "group_pos", F.posexplode(ms).alias("measure_pos", "m"))
    val = V.get(F.col("m"), "$.value")
    unit = V.get(F.col("m"), "$.unit")
    unit_int = F.try_variant_get(unit, "$", "int")
    ok = V.is_object(F.col("m")) & V.is_numeric_value(val) & (unit.isNull() | (V.is_integer(unit) & unit_int.isNotNull()))
    return m.where(ok).select(
        "response_id",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("measure_pos").cast("int").alias("measure_pos"),
        F.to_json(V.get(F.col("m"), "$.type")).alias("type"),
        V.scale_measure(val, unit_int).alias("scaled"),
    )


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each good steps pull: its 31-day window and how the returned days fit it."""
    good = good_parsed(spark, data_dir, "steps")
    per_item = good.select(
        *PULL_KEY, "request_date", F.explode_outer(
            F.filter("items", lambda x: x["status"] == "kept")).alias("it"))
    agg = per_item.groupBy(*PULL_KEY).agg(
        F.max("request_date").alias("window_end"),
        F.collect_list(F.col("it.date")).alias("_dates"),
    )
    start = F.date_sub(F.col("window_end"), 30)
    inside = F.filter("_dates", lambda d: d.between(start, F.col("window_end")))
    outside = F.filter("_dates", lambda d: (d < start) | (d > F.col("window_end")))
    days_in = F.array_size(F.array_distinct(inside))
    return agg.select(
        "user_id", "pulled_at",
        start.alias("window_start"),
        "window_end",
        days_in.cast("int").alias("days_in_window"),
        F.array_size(outside).cast("int").alias("days_outside"),
        (F.lit(31) - days_in).cast("int").alias("days_missing"),
    )


def request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sleep pull expanded to its requested days, with the gaps and the pull's health."""
    r = dedupe(responses(spark, data_dir).where(F.col("feed") == "sleep"))
    pulls = r.groupBy("user_id", "pulled_at").agg(
        F.min("request_date").alias("first_day"),
        F.max("request_date").alias("last_day"),
        F.collect_set("request_date").alias("_asked"),
        F.min(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("all_ok"),
    )
    span = F.when(
        F.col("first_day") <= F.col("last_day"),
        F.sequence(F.col("first_day"), F.col("last_day"), F.expr("INTERVAL 1 DAY")),
    )
    missing = F.coalesce(F.array_sort(F.array_except(span, F.col("_asked"))), F.array().cast("array<date>"))
    out = pulls.select(
        "user_id", "pulled_at", "first_day", "last_day",
        F.array_size("_asked").cast("int").alias("days"),
        missing.alias("missing_days"),
        "all_ok",
    )
    return out.withColumn(
        "complete", (F.col("days") == 31) & (F.array_size("missing_days") == 0) & F.col("all_ok"))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

REQUEST_DAYS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses WHERE feed = 'sleep'),
p AS (
  SELECT user_id, pulled_at, min(request_date) AS first_day, max(request_date) AS last_day,
         count(DISTINCT request_date)::INT AS days, list(DISTINCT request_date) FILTER (WHERE request_date IS NOT NULL) AS asked,
         bool_and(coalesce(http_status = 200, false)) AS all_ok
  FROM r GROUP BY ALL
)
SELECT user_id, pulled_at, first_day, last_day, days,
       CASE WHEN first_day IS NULL THEN []::DATE[] ELSE list_sort(list_filter(
         list_transform(generate_series(first_day, last_day, INTERVAL 1 DAY), lambda d: CAST(d AS DATE)),
         lambda d: NOT list_contains(asked, d))) END AS missing_days,
       all_ok,
       days = 31 AND all_ok AND (first_day IS NULL OR len(list_filter(
         list_transform(generate_series(first_day, last_day, INTERVAL 1 DAY), lambda d: CAST(d AS DATE)),
         lambda d: NOT list_contains(asked, d))) = 0) AS complete
FROM p
"""
