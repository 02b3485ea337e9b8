"""Member-level summaries and trends over the stored feed tables.

Summaries pre-aggregate to one row per (member, day) before grouping by week
or month, so every shuffle carries partial aggregates rather than raw rows.
Date-ordered windows are partitioned by member: a member's partition holds at
most one row per calendar day of history (plus stored duplicates), so its size
is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.time import local_date, month_start, week_start
from pulsegrid.operators.daily import last_per_day
from pulsegrid.operators.merge import latest_pull_rows
from pulsegrid.operators.pulls import good_responses, parse_daily, parse_sleep
from pulsegrid.plans.common import responses, stored


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("date").isNotNull())


def daily_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, date, weight_kg): weight of the last reading of each Pacific/Auckland day."""
    return last_per_day(stored(spark, data_dir, "weight")).select("user_id", "date", "weight_kg")


def _per_day_feeds(spark: SparkSession, data_dir: str, with_weight: bool) -> DataFrame:
    """One row per (user_id, date) with pre-aggregated sums, counts and presence flags."""
    steps = _dated(stored(spark, data_dir, "steps")).groupBy("user_id", "date").agg(
        F.sum("steps").alias("steps_sum"), F.count("*").alias("steps_n"), F.max("steps").alias("steps_max"))
    heart = _dated(stored(spark, data_dir, "heart")).groupBy("user_id", "date").agg(
        F.sum("resting_hr").alias("hr_sum"), F.count("resting_hr").alias("hr_n"),
        F.max("resting_hr").alias("hr_max"), F.count("*").alias("heart_rows"))
    sleep = _dated(stored(spark, data_dir, "sleep")).groupBy("user_id", "date").agg(
        F.sum("minutes_asleep").alias("asleep_sum"), F.count("minutes_asleep").alias("asleep_n"),
        F.max("minutes_asleep").alias("asleep_max"), F.count("*").alias("sleep_rows"))
    parts = [steps, heart, sleep]
    if with_weight:
        parts.append(last_per_day(stored(spark, data_dir, "weight")).select(
            "user_id", "date", "weight_kg"))
    return reduce(lambda a, b: a.join(b, ["user_id", "date"], "full"), parts)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and ISO week: mean steps, resting heart rate and sleep, with the days behind each."""
    d = _per_day_feeds(spark, data_dir, with_weight=False).withColumn("week_start", week_start(F.col("date")))
    return d.groupBy("user_id", "week_start").agg(
        (F.sum("steps_sum") / F.sum("steps_n")).alias("avg_steps"),
        F.count("steps_n").cast("int").alias("steps_days"),
        (F.sum("hr_sum") / F.sum("hr_n")).alias("avg_resting_hr"),
        F.count(F.when(F.col("hr_n") > 0, 1)).cast("int").alias("hr_days"),
        (F.sum("asleep_sum") / F.sum("asleep_n")).alias("avg_asleep"),
        F.count(F.when(F.col("asleep_n") > 0, 1)).cast("int").alias("sleep_days"),
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and month: steps total, mean heart rate and sleep, and daily-weight statistics."""
    d = _per_day_feeds(spark, data_dir, with_weight=True).withColumn("month", month_start(F.col("date")))
    return d.groupBy("user_id", "month").agg(
        F.sum("steps_sum").cast("bigint").alias("total_steps"),
        (F.sum("hr_sum") / F.sum("hr_n")).alias("avg_resting_hr"),
        (F.sum("asleep_sum") / F.sum("asleep_n")).alias("avg_asleep"),
        F.count("weight_kg").cast("int").alias("weigh_days"),
        F.avg("weight_kg").alias("avg_weight"),
        F.min("weight_kg").alias("min_weight"),
        F.max("weight_kg").alias("max_weight"),
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and month: days covered by each feed and by all four."""
    d = _per_day_feeds(spark, data_dir, with_weight=True).withColumn("month", month_start(F.col("date")))
    has = {
        "steps": F.col("steps_n").isNotNull(),
        "heart": F.coalesce(F.col("hr_n") > 0, F.lit(False)),
        "sleep": F.coalesce(F.col("asleep_n") > 0, F.lit(False)),
        "weight": F.col("weight_kg").isNotNull(),
    }
    return d.groupBy("user_id", "month").agg(
        F.count(F.when(has["steps"], 1)).cast("int").alias("steps_days"),
        F.count(F.when(has["heart"], 1)).cast("int").alias("heart_days"),
        F.count(F.when(has["sleep"], 1)).cast("int").alias("sleep_days"),
        F.count(F.when(has["weight"], 1)).cast("int").alias("weight_days"),
        F.count(F.when(has["steps"] & has["heart"] & has["sleep"] & has["weight"], 1)).cast("int").alias("all_days"),
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each member's stored steps history."""
    days = _dated(stored(spark, data_dir, "steps")).select("user_id", "date").distinct()
    w = Window.partitionBy("user_id").orderBy("date")
    prev = days.withColumn("prev", F.lag("date").over(w))
    gaps = prev.where(F.date_diff(F.col("date"), F.col("prev")) > 1)
    return gaps.select(
        "user_id",
        F.date_add(F.col("prev"), 1).alias("gap_start"),
        F.date_sub(F.col("date"), 1).alias("gap_end"),
        (F.date_diff(F.col("date"), F.col("prev")) - 1).cast("int").alias("days"),
    )


def step_goal_streaks(spark: SparkSession, data_dir: str, goal: int = 10000) -> DataFrame:
    """Each member's longest run of consecutive days whose steps reach ``goal`` (earliest on ties)."""
    s = stored(spark, data_dir, "steps")
    users = s.select("user_id").distinct()
    q = _dated(s).groupBy("user_id", "date").agg(F.max("steps").alias("best")).where(F.col("best") >= goal)
    # Consecutive qualifying dates share date minus their rank within the member.
    w = Window.partitionBy("user_id").orderBy("date")
    islands = q.withColumn("island", F.date_sub(F.col("date"), F.row_number().over(w)))
    runs = islands.groupBy("user_id", "island").agg(
        F.count("*").alias("n"), F.min("date").alias("start"), F.max("date").alias("end"))
    best = runs.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "start", "end")).alias("b"))
    return users.join(best, "user_id", "left").select(
        "user_id",
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("int").alias("longest_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def weight_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weight with its trailing seven-calendar-day mean over days that have a weigh-in."""
    d = daily_weights(spark, data_dir).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("user_id").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "user_id", "date", "weight_kg",
        F.avg("weight_kg").over(w).alias("avg_7d"),
        F.count("weight_kg").over(w).cast("int").alias("days_7d"),
    )


def _smooth(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        pdf["trend"] = pdf["weight_kg"].ewm(alpha=alpha, adjust=False).mean()
        pdf["deviation"] = pdf["weight_kg"] - pdf["trend"]
        return pdf[["user_id", "date", "weight_kg", "trend", "deviation"]]
    return run


def weight_trend_smoothed(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed weight trend over each member's weigh-in days.

    The recurrence (each day's trend built from the previous one) has no
    built-in window form, so it runs per member with ``applyInPandas``; a
    member's group is at most one row per calendar day of history.
    """
    return daily_weights(spark, data_dir).groupBy("user_id").applyInPandas(
        _smooth(alpha), "user_id bigint, date date, weight_kg double, trend double, deviation double")


def weight_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weight change per week over each member's weigh-in days."""
    d = daily_weights(spark, data_dir).withColumn("x", F.unix_date("date").cast("double"))
    agg = d.groupBy("user_id").agg(
        F.count("*").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.regr_slope("weight_kg", "x").alias("b"), F.avg("weight_kg").alias("my"), F.avg("x").alias("mx"),
        F.min("x").alias("x0"),
    ).where(F.col("days") >= 2)
    return agg.select(
        "user_id", F.col("days").cast("int").alias("days"), "first_date", "last_date",
        (F.col("b") * 7).alias("kg_per_week"),
        (F.col("my") - F.col("b") * (F.col("mx") - F.col("x0"))).alias("start_kg"),
    )


def weight_change_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and local month: weigh-in days and the change from first to last daily weight."""
    d = daily_weights(spark, data_dir).withColumn("month", month_start(F.col("date")))
    agg = d.groupBy("user_id", "month").agg(
        F.count("*").cast("int").alias("days"),
        F.min_by("weight_kg", "date").alias("first_weight"),
        F.max_by("weight_kg", "date").alias("last_weight"),
    )
    return agg.withColumn("change", F.col("last_weight") - F.col("first_weight"))


def multi_reading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local days with two or more weigh-ins and their spread."""
    w = stored(spark, data_dir, "weight").withColumn("date", local_date(F.col("measured_at")))
    agg = w.groupBy("user_id", "date").agg(
        F.count("*").alias("readings"), F.min("weight_kg").alias("min_kg"), F.max("weight_kg").alias("max_kg"),
        F.min("measured_at").alias("first_at"), F.max("measured_at").alias("last_at"),
    ).where(F.col("readings") >= 2)
    return agg.select("user_id", "date", "readings", "min_kg", "max_kg",
                      (F.col("max_kg") - F.col("min_kg")).alias("spread"), "first_at", "last_at")


def resting_hr_anomalies(spark: SparkSession, data_dir: str, window_days: int = 28,
                         min_rows: int = 14, threshold: float = 3.0) -> DataFrame:
    """Days whose resting heart rate is far above the member's previous four weeks."""
    h = _dated(stored(spark, data_dir, "heart")).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("user_id").orderBy("_day").rangeBetween(-window_days, -1)
    b = h.select(
        "user_id", "date", "resting_hr",
        F.avg("resting_hr").over(w).alias("baseline_mean"),
        F.stddev_samp("resting_hr").over(w).alias("baseline_sd"),
        F.count("resting_hr").over(w).cast("int").alias("baseline_rows"),
    )
    z = (F.col("resting_hr") - F.col("baseline_mean")) / F.col("baseline_sd")
    return b.where((F.col("baseline_rows") >= min_rows) & (F.col("baseline_sd") > 0)).withColumn(
        "z", z).where(F.col("z") >= threshold)


def surrounding_days(readings: DataFrame, days: int) -> tuple[DataFrame, Window, Column]:
    """Readings (user_id, measured_at) for windows that reach `days` either side, split by time.

    A member's history is cut into stretches of a few windows each, so one who weighs in all the time is
    many groups. A reading is in each stretch where a window may reach it. Returns the readings, the window,
    and the condition that holds once for each reading: in its own stretch, where its window is whole.
    """
    span = days * 86_400_000_000
    width = 4 * span + 86_400_000_000
    at = F.unix_micros("measured_at")
    split = readings.withColumn("_us", at).withColumn(
        "_stretch", F.explode_outer(F.sequence(F.floor((at - span) / width), F.floor((at + span) / width))))
    window = Window.partitionBy("user_id", "_stretch").orderBy("_us").rangeBetween(-span, span)
    return split, window, F.col("_stretch").eqNullSafe(F.floor(at / width))


def weight_outliers(spark: SparkSession, data_dir: str, half_window_days: int = 15,
                    limit: float = 0.10) -> DataFrame:
    """Weigh-ins far from the median of the member's readings within the surrounding days."""
    readings, window, own = surrounding_days(stored(spark, data_dir, "weight"), half_window_days)
    ref = readings.select(
        "user_id", "measured_at", "weight_kg", own.alias("_own"),
        F.percentile("weight_kg", F.lit(0.5)).over(window).alias("reference_kg"),
        F.count("weight_kg").over(window).cast("int").alias("window_rows"),
    ).where("_own").drop("_own")
    dev = F.col("weight_kg") - F.col("reference_kg")
    return ref.where(F.abs(dev) > limit * F.col("reference_kg")).withColumn("deviation", dev)


def sleep_stage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of deep, REM and light sleep among nights with stage data."""
    s = stored(spark, data_dir, "sleep").where(
        F.col("date").isNotNull() & (F.col("minutes_asleep") > 0) & F.col("minutes_deep").isNotNull()
        & F.col("minutes_rem").isNotNull() & F.col("minutes_light").isNotNull()
    ).withColumn("month", month_start(F.col("date")))
    agg = s.groupBy("user_id", "month").agg(
        F.count("*").cast("int").alias("nights"),
        F.sum("minutes_deep").alias("_d"), F.sum("minutes_rem").alias("_r"), F.sum("minutes_light").alias("_l"),
        F.sum("minutes_asleep").alias("_a"), F.avg("efficiency").alias("avg_efficiency"),
    )
    return agg.select(
        "user_id", "month", "nights",
        (F.col("_d") / F.col("_a")).alias("deep_share"),
        (F.col("_r") / F.col("_a")).alias("rem_share"),
        (F.col("_l") / F.col("_a")).alias("light_share"),
        "avg_efficiency",
    )


def steps_sleep_correlation(spark: SparkSession, data_dir: str, min_pairs: int = 10) -> DataFrame:
    """Per member, Pearson correlation of a day's steps with the following night's sleep."""
    st = _dated(stored(spark, data_dir, "steps")).groupBy("user_id", "date").agg(F.max("steps").alias("s"))
    sl = _dated(stored(spark, data_dir, "sleep")).groupBy("user_id", "date").agg(
        F.max("minutes_asleep").alias("m")).where(F.col("m").isNotNull())
    sl = sl.select("user_id", F.date_sub(F.col("date"), 1).alias("date"), "m")
    pairs = st.join(sl, ["user_id", "date"])
    agg = pairs.groupBy("user_id").agg(
        F.count("*").cast("int").alias("pairs"),
        F.corr(F.col("s").cast("double"), F.col("m").cast("double")).alias("_c"),
        F.var_pop("s").alias("_vs"), F.var_pop("m").alias("_vm"),
    )
    ok = (F.col("pairs") >= min_pairs) & (F.col("_vs") > 0) & (F.col("_vm") > 0)
    return agg.select("user_id", "pairs", F.when(ok, F.col("_c")).alias("correlation"))


def top_steppers_monthly(spark: SparkSession, data_dir: str, k: int = 10, min_days: int = 15) -> DataFrame:
    """The ``k`` members with the highest mean daily steps each month, among those with enough days.

    ``row_number() <= k`` per month is planned as a window group limit, so
    each map task forwards at most ``k`` candidates per month to the shuffle.
    """
    s = _dated(stored(spark, data_dir, "steps")).withColumn("month", month_start(F.col("date")))
    per = s.groupBy("user_id", "month").agg(
        F.count_distinct("date").cast("int").alias("days"), F.avg("steps").alias("avg_steps"),
    ).where(F.col("days") >= min_days)
    w = Window.partitionBy("month").orderBy(F.col("avg_steps").desc(), F.col("user_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "user_id", "avg_steps", "days")


def population_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day across all members: reporters, rows, mean, exact median and maximum steps."""
    s = _dated(stored(spark, data_dir, "steps"))
    return s.groupBy("date").agg(
        F.count_distinct("user_id").alias("members"),
        F.count("*").alias("rows"),
        F.avg("steps").alias("mean_steps"),
        F.median("steps").alias("median_steps"),
        F.max("steps").alias("max_steps"),
    )


def approx_steps_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Monthly population percentiles of daily steps from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error by n/10,000,
    well inside 1%, and always returns a value present in the data.
    """
    s = _dated(stored(spark, data_dir, "steps")).withColumn("month", month_start(F.col("date")))
    agg = s.groupBy("month").agg(
        F.count("*").alias("n"),
        F.percentile_approx("steps", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("month", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                      F.col("_p")[2].alias("p90"))


def member_daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member and calendar day from first to last day with data, gaps included."""
    d = _per_day_feeds(spark, data_dir, with_weight=True)
    vals = d.select(
        "user_id", "date", F.col("steps_max").alias("steps"), F.col("hr_max").alias("resting_hr"),
        F.col("asleep_max").alias("minutes_asleep"), "weight_kg",
    )
    span = vals.groupBy("user_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select("user_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    out = days.join(vals, ["user_id", "date"], "left")
    feeds = sum(F.col(c).isNotNull().cast("int") for c in ("steps", "resting_hr", "minutes_asleep", "weight_kg"))
    return out.select("user_id", "date", "steps", "resting_hr", "minutes_asleep", "weight_kg",
                      feeds.cast("int").alias("feeds"))


SLEEP_CHECKS = ("stage_sum", "asleep_over_bed", "efficiency_range", "efficiency_mismatch")


def sleep_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sleep rows whose totals, stages and efficiency disagree, with every failed check."""
    s = stored(spark, data_dir, "sleep")
    a, b, e = F.col("minutes_asleep"), F.col("minutes_in_bed"), F.col("efficiency")
    deep, light, rem = F.col("minutes_deep"), F.col("minutes_light"), F.col("minutes_rem")
    checks = [
        deep.isNotNull() & light.isNotNull() & rem.isNotNull() & a.isNotNull() & ((deep + light + rem) != a),
        a.isNotNull() & b.isNotNull() & (a > b),
        e.isNotNull() & ((e < 0) | (e > 100)),
        e.isNotNull() & a.isNotNull() & b.isNotNull() & (b > 0) & (F.abs(e - 100.0 * a / b) > 5),
    ]
    problems = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                  for c, n in zip(checks, SLEEP_CHECKS)]), lambda x: x.isNotNull())
    return s.select("user_id", "date", "minutes_asleep", "minutes_in_bed", "efficiency",
                    problems.alias("problems")).where(F.array_size("problems") > 0)


def weekly_zone_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's minutes per heart rate zone and week, from zones that heart pulls carry but the stored table drops.

    Each day counts the entries of the newest good pull that has some, all of them if it repeats one.
    """
    heart = responses(spark, data_dir).where(F.col("feed") == "heart")
    entries = good_responses(parse_daily(heart, "heart", zones=True)).select("user_id", "pulled_at", F.inline("zones"))
    return (latest_pull_rows(entries, ["user_id", "date"]).groupBy("user_id", week_start(F.col("date")).alias("week_start"), "zone")
            .agg(F.sum("minutes").alias("minutes"), F.count_distinct("date").cast("int").alias("days")))


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the middle of each member's sleep varies in a month, and where it lies at weekends and on other days.

    It comes from sleep logs that pulls carry but the stored table drops. A date counts the longest main
    sleep, then the earliest, of the newest good pull that has one. Middles are minutes after the midnight that begins the date.
    """
    landed = responses(spark, data_dir).where(F.col("feed") == "sleep")
    logs = good_responses(parse_sleep(landed, logs=True)).select("user_id", "pulled_at", F.inline("logs"))
    chosen = logs.groupBy("user_id", "date").agg(F.max(F.struct("pulled_at", "duration", (-F.col("start")).alias("before"))).alias("log"))
    middle = (F.col("log.duration") / 2 - F.col("log.before")) / 60_000
    weekend = F.dayofweek("date").isin(1, 7)
    return (chosen.groupBy("user_id", F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("nights"), F.stddev_samp(middle).alias("midpoint_sd"),
                 F.avg(F.when(weekend, middle)).alias("weekend_midpoint"), F.avg(F.when(~weekend, middle)).alias("weekday_midpoint")))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

_DAILY_WEIGHT_CTE = """
dw AS (
  SELECT user_id, CAST(timezone('Pacific/Auckland', measured_at) AS DATE) AS date,
         first(weight_kg ORDER BY measured_at DESC, grpid DESC NULLS LAST, weight_kg DESC) AS weight_kg
  FROM weight_log GROUP BY ALL
)"""

WEEKLY_SUMMARY_SQL = """
WITH s AS (SELECT user_id, date_trunc('week', date)::DATE AS wk, date, steps FROM steps_daily WHERE date IS NOT NULL),
h AS (SELECT user_id, date_trunc('week', date)::DATE AS wk, date, resting_hr FROM heart_daily WHERE date IS NOT NULL),
z AS (SELECT user_id, date_trunc('week', date)::DATE AS wk, date, minutes_asleep FROM sleep_daily WHERE date IS NOT NULL),
k AS (SELECT user_id, wk FROM s UNION SELECT user_id, wk FROM h UNION SELECT user_id, wk FROM z),
sa AS (SELECT user_id, wk, avg(steps) AS a, count(DISTINCT date) AS n FROM s GROUP BY ALL),
ha AS (SELECT user_id, wk, avg(resting_hr) AS a, count(DISTINCT date) FILTER (WHERE resting_hr IS NOT NULL) AS n FROM h GROUP BY ALL),
za AS (SELECT user_id, wk, avg(minutes_asleep) AS a, count(DISTINCT date) FILTER (WHERE minutes_asleep IS NOT NULL) AS n FROM z GROUP BY ALL)
SELECT k.user_id, k.wk AS week_start, sa.a AS avg_steps, coalesce(sa.n, 0)::INT AS steps_days,
       ha.a AS avg_resting_hr, coalesce(ha.n, 0)::INT AS hr_days, za.a AS avg_asleep, coalesce(za.n, 0)::INT AS sleep_days
FROM k LEFT JOIN sa USING (user_id, wk) LEFT JOIN ha USING (user_id, wk) LEFT JOIN za USING (user_id, wk)
"""

MONTHLY_SUMMARY_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()},
s AS (SELECT user_id, date_trunc('month', date)::DATE AS m, steps FROM steps_daily WHERE date IS NOT NULL),
h AS (SELECT user_id, date_trunc('month', date)::DATE AS m, resting_hr FROM heart_daily WHERE date IS NOT NULL),
z AS (SELECT user_id, date_trunc('month', date)::DATE AS m, minutes_asleep FROM sleep_daily WHERE date IS NOT NULL),
w AS (SELECT user_id, date_trunc('month', date)::DATE AS m, weight_kg FROM dw),
k AS (SELECT user_id, m FROM s UNION SELECT user_id, m FROM h UNION SELECT user_id, m FROM z UNION SELECT user_id, m FROM w),
sa AS (SELECT user_id, m, sum(steps)::BIGINT AS t FROM s GROUP BY ALL),
ha AS (SELECT user_id, m, avg(resting_hr) AS a FROM h GROUP BY ALL),
za AS (SELECT user_id, m, avg(minutes_asleep) AS a FROM z GROUP BY ALL),
wa AS (SELECT user_id, m, count(*) AS n, avg(weight_kg) AS a, min(weight_kg) AS lo, max(weight_kg) AS hi FROM w GROUP BY ALL)
SELECT k.user_id, k.m AS month, sa.t AS total_steps, ha.a AS avg_resting_hr, za.a AS avg_asleep,
       coalesce(wa.n, 0)::INT AS weigh_days, wa.a AS avg_weight, wa.lo AS min_weight, wa.hi AS max_weight
FROM k LEFT JOIN sa USING (user_id, m) LEFT JOIN ha USING (user_id, m) LEFT JOIN za USING (user_id, m)
LEFT JOIN wa USING (user_id, m)
"""

FEED_COVERAGE_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()},
s AS (SELECT DISTINCT user_id, date FROM steps_daily WHERE date IS NOT NULL),
h AS (SELECT DISTINCT user_id, date FROM heart_daily WHERE date IS NOT NULL AND resting_hr IS NOT NULL),
z AS (SELECT DISTINCT user_id, date FROM sleep_daily WHERE date IS NOT NULL AND minutes_asleep IS NOT NULL),
w AS (SELECT DISTINCT user_id, date FROM dw),
anyday AS (SELECT user_id, date FROM steps_daily WHERE date IS NOT NULL
           UNION SELECT user_id, date FROM heart_daily WHERE date IS NOT NULL
           UNION SELECT user_id, date FROM sleep_daily WHERE date IS NOT NULL
           UNION SELECT user_id, date FROM w)
SELECT a.user_id, date_trunc('month', a.date)::DATE AS month,
       count(s.date)::INT AS steps_days, count(h.date)::INT AS heart_days, count(z.date)::INT AS sleep_days,
       count(w.date)::INT AS weight_days,
       count(*) FILTER (WHERE s.date IS NOT NULL AND h.date IS NOT NULL AND z.date IS NOT NULL AND w.date IS NOT NULL)::INT AS all_days
FROM anyday a LEFT JOIN s USING (user_id, date) LEFT JOIN h USING (user_id, date)
LEFT JOIN z USING (user_id, date) LEFT JOIN w USING (user_id, date)
GROUP BY ALL
"""

MISSING_DAY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT user_id, date FROM steps_daily WHERE date IS NOT NULL),
p AS (SELECT user_id, date, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS prev FROM d)
SELECT user_id, prev + 1 AS gap_start, date - 1 AS gap_end, (date - prev - 1)::INT AS days
FROM p WHERE date - prev > 1
"""

STEP_GOAL_STREAKS_SQL = """
WITH q AS (SELECT user_id, date FROM steps_daily WHERE date IS NOT NULL GROUP BY ALL HAVING max(steps) >= 10000),
i AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INT) AS grp FROM q),
r AS (SELECT user_id, count(*) AS n, min(date) AS s, max(date) AS e FROM i GROUP BY user_id, grp),
b AS (SELECT user_id, n, s, e, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, s) AS rk FROM r),
u AS (SELECT DISTINCT user_id FROM steps_daily)
SELECT u.user_id, coalesce(b.n, 0)::INT AS longest_days, b.s AS streak_start, b.e AS streak_end
FROM u LEFT JOIN b ON b.user_id = u.user_id AND b.rk = 1
"""

WEIGHT_ROLLING_7D_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()}
SELECT user_id, date, weight_kg,
       avg(weight_kg) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d,
       count(*) OVER (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::INT AS days_7d
FROM dw
"""

WEIGHT_TREND_SLOPE_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()},
x AS (SELECT user_id, date, weight_kg, (date - min(date) OVER (PARTITION BY user_id))::DOUBLE AS t FROM dw)
SELECT user_id, count(*)::INT AS days, min(date) AS first_date, max(date) AS last_date,
       7 * regr_slope(weight_kg, t) AS kg_per_week, regr_intercept(weight_kg, t) AS start_kg
FROM x GROUP BY user_id HAVING count(*) >= 2
"""

WEIGHT_CHANGE_MONTHLY_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()}
SELECT user_id, date_trunc('month', date)::DATE AS month, count(*)::INT AS days,
       arg_min(weight_kg, date) AS first_weight, arg_max(weight_kg, date) AS last_weight,
       arg_max(weight_kg, date) - arg_min(weight_kg, date) AS change
FROM dw GROUP BY ALL
"""

MULTI_READING_DAYS_SQL = """
SELECT user_id, CAST(timezone('Pacific/Auckland', measured_at) AS DATE) AS date, count(*) AS readings,
       min(weight_kg) AS min_kg, max(weight_kg) AS max_kg, max(weight_kg) - min(weight_kg) AS spread,
       min(measured_at) AS first_at, max(measured_at) AS last_at
FROM weight_log GROUP BY ALL HAVING count(*) >= 2
"""

RESTING_HR_ANOMALIES_SQL = """
WITH h AS (SELECT user_id, date, resting_hr FROM heart_daily WHERE date IS NOT NULL),
b AS (
  SELECT user_id, date, resting_hr,
         avg(resting_hr) OVER w AS baseline_mean, stddev_samp(resting_hr) OVER w AS baseline_sd,
         count(resting_hr) OVER w AS baseline_rows
  FROM h
  WINDOW w AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT user_id, date, resting_hr, baseline_mean, baseline_sd, baseline_rows::INT AS baseline_rows,
       (resting_hr - baseline_mean) / baseline_sd AS z
FROM b WHERE baseline_rows >= 14 AND baseline_sd > 0 AND (resting_hr - baseline_mean) / baseline_sd >= 3
"""

WEIGHT_OUTLIERS_SQL = """
WITH r AS (
  SELECT a.user_id, a.measured_at, a.weight_kg, median(b.weight_kg) AS reference_kg, count(*)::INT AS window_rows
  FROM (SELECT *, row_number() OVER () AS rid FROM weight_log) a
  JOIN weight_log b ON b.user_id = a.user_id
   AND b.measured_at BETWEEN a.measured_at - INTERVAL 15 DAY AND a.measured_at + INTERVAL 15 DAY
  GROUP BY a.rid, a.user_id, a.measured_at, a.weight_kg
)
SELECT user_id, measured_at, weight_kg, reference_kg, window_rows, weight_kg - reference_kg AS deviation
FROM r WHERE abs(weight_kg - reference_kg) > 0.10 * reference_kg
"""

SLEEP_STAGE_SHARES_SQL = """
SELECT user_id, date_trunc('month', date)::DATE AS month, count(*)::INT AS nights,
       sum(minutes_deep) / sum(minutes_asleep) AS deep_share, sum(minutes_rem) / sum(minutes_asleep) AS rem_share,
       sum(minutes_light) / sum(minutes_asleep) AS light_share, avg(efficiency) AS avg_efficiency
FROM sleep_daily
WHERE date IS NOT NULL AND minutes_asleep > 0 AND minutes_deep IS NOT NULL AND minutes_rem IS NOT NULL
  AND minutes_light IS NOT NULL
GROUP BY ALL
"""

STEPS_SLEEP_CORRELATION_SQL = """
WITH s AS (SELECT user_id, date, max(steps) AS s FROM steps_daily WHERE date IS NOT NULL GROUP BY ALL),
z AS (SELECT user_id, date, max(minutes_asleep) AS m FROM sleep_daily WHERE date IS NOT NULL AND minutes_asleep IS NOT NULL GROUP BY ALL),
p AS (SELECT s.user_id, s.s::DOUBLE AS s, z.m::DOUBLE AS m FROM s JOIN z ON z.user_id = s.user_id AND z.date = s.date + 1)
SELECT user_id, count(*)::INT AS pairs,
       CASE WHEN count(*) >= 10 AND var_pop(s) > 0 AND var_pop(m) > 0 THEN corr(s, m) END AS correlation
FROM p GROUP BY user_id
"""

TOP_STEPPERS_MONTHLY_SQL = """
WITH u AS (
  SELECT user_id, date_trunc('month', date)::DATE AS month, count(DISTINCT date)::INT AS days, avg(steps) AS avg_steps
  FROM steps_daily WHERE date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT date) >= 15
),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY avg_steps DESC, user_id)::INT AS rank FROM u)
SELECT month, rank, user_id, avg_steps, days FROM r WHERE rank <= 10
"""

POPULATION_DAILY_STATS_SQL = """
SELECT date, count(DISTINCT user_id) AS members, count(*) AS rows, avg(steps) AS mean_steps,
       median(steps)::DOUBLE AS median_steps, max(steps) AS max_steps
FROM steps_daily WHERE date IS NOT NULL GROUP BY date
"""

MEMBER_DAILY_TIMELINE_SQL = f"""
WITH {_DAILY_WEIGHT_CTE.strip()},
s AS (SELECT user_id, date, max(steps) AS steps FROM steps_daily WHERE date IS NOT NULL GROUP BY ALL),
h AS (SELECT user_id, date, max(resting_hr) AS resting_hr FROM heart_daily WHERE date IS NOT NULL GROUP BY ALL),
z AS (SELECT user_id, date, max(minutes_asleep) AS minutes_asleep FROM sleep_daily WHERE date IS NOT NULL GROUP BY ALL),
a AS (SELECT user_id, date FROM s UNION SELECT user_id, date FROM h UNION SELECT user_id, date FROM z
      UNION SELECT user_id, date FROM dw),
span AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM a GROUP BY user_id),
days AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.user_id, d.date, s.steps, h.resting_hr, z.minutes_asleep, dw.weight_kg,
       ((s.steps IS NOT NULL)::INT + (h.resting_hr IS NOT NULL)::INT + (z.minutes_asleep IS NOT NULL)::INT
        + (dw.weight_kg IS NOT NULL)::INT)::INT AS feeds
FROM days d LEFT JOIN s USING (user_id, date) LEFT JOIN h USING (user_id, date)
LEFT JOIN z USING (user_id, date) LEFT JOIN dw USING (user_id, date)
"""

SLEEP_CONSISTENCY_CHECK_SQL = """
WITH c AS (
  SELECT user_id, date, minutes_asleep, minutes_in_bed, efficiency,
         list_filter([
           CASE WHEN minutes_deep IS NOT NULL AND minutes_light IS NOT NULL AND minutes_rem IS NOT NULL
                 AND minutes_asleep IS NOT NULL AND minutes_deep + minutes_light + minutes_rem <> minutes_asleep
                THEN 'stage_sum' END,
           CASE WHEN minutes_asleep > minutes_in_bed THEN 'asleep_over_bed' END,
           CASE WHEN efficiency < 0 OR efficiency > 100 THEN 'efficiency_range' END,
           CASE WHEN minutes_in_bed > 0 AND abs(efficiency - 100.0 * minutes_asleep / minutes_in_bed) > 5
                THEN 'efficiency_mismatch' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM sleep_daily
)
SELECT * FROM c WHERE len(problems) > 0
"""
