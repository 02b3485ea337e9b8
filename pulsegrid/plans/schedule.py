"""Planning pulls: what to ask for on a day, which days were never asked for, and how long days wait."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.time import utc_date
from pulsegrid.operators.extract import feed_rows
from pulsegrid.operators.pulls import parse_feed, without_failed
from pulsegrid.plans.common import members, responses, stored
from pulsegrid.plans.feeds import good_parsed
from pulsegrid.schemas import FEEDS
from pulsegrid.session import Staging

REACH = 31  # dates that one pull asks for: its day and the 30 before
PLANNED_DAY = dt.date(2024, 12, 31)


def pull_requests(people: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The requests that the pulls of a day, today by default, must send for `people`: user_id, feed, start_date, end_date.

    Steps and heart take one request for the whole lookback window and sleep one for each of its days.
    Weight is fetched whole, without dates, for those who have a scale.
    """
    end = F.current_date() if as_of is None else F.lit(as_of)
    start = F.date_sub(end, REACH - 1)

    def request(feed: str, first: F.Column, last: F.Column) -> F.Column:
        return F.struct(F.lit(feed).alias("feed"), first.cast("date").alias("start_date"), last.cast("date").alias("end_date"))

    nights = F.transform(F.sequence(start, end, F.expr("INTERVAL 1 DAY")), lambda day: request("sleep", day, day))
    weight = F.when(F.col("scale_account").isNotNull(), F.array(request("weight", F.lit(None), F.lit(None))))
    all_ = F.concat(F.array(request("steps", start, end), request("heart", start, end)), nights, F.coalesce(weight, F.array()))
    return people.select("user_id", F.inline(all_))


def plan_pulls(spark: SparkSession, data_dir: str, as_of: dt.date | None = PLANNED_DAY) -> DataFrame:
    """The requests of one day's pulls for every member; None plans those of today."""
    return pull_requests(members(spark, data_dir), as_of)


def uncovered(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The days between the first and last of `intervals` (keys, start_date, end_date) that none covers, as intervals.

    Equal intervals are one, so a key has at most a few for each day of the calendar.
    """
    earlier = Window.partitionBy(*keys).orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    return (intervals.distinct().withColumn("until", F.max("end_date").over(earlier))
            .where(F.col("start_date") > F.date_add("until", 1))
            .select(*keys, F.date_add("until", 1).alias("start_date"), F.date_sub("start_date", 1).alias("end_date")))


def backfill_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pulls that fill holes in members' histories, each of at most 31 days.

    A day is covered if a good pull asked for it, whatever came back, or if it is stored. A stored row also
    proves a load on the day of its stamp, which asked for that day and the 30 before.
    """
    asked = []
    for feed in ("steps", "heart", "sleep"):
        back = 0 if feed == "sleep" else REACH - 1
        rows = stored(spark, data_dir, feed)
        stamped = utc_date(F.col("ingested_at"))
        spans = [good_parsed(spark, data_dir, feed).select("user_id", F.date_sub("request_date", back).alias("start_date"), F.col("request_date").alias("end_date")),
                 rows.select("user_id", F.col("date").alias("start_date"), F.col("date").alias("end_date")),
                 rows.select("user_id", F.date_sub(stamped, REACH - 1).alias("start_date"), stamped.alias("end_date"))]
        asked += [s.where(F.col("end_date").isNotNull()).withColumn("feed", F.lit(feed)) for s in spans]
    holes = uncovered(reduce(DataFrame.unionByName, asked), ["user_id", "feed"])
    pieces = holes.withColumn("first", F.explode(F.sequence("start_date", "end_date", F.expr(f"INTERVAL {REACH} DAY"))))
    last = F.least(F.date_add("first", REACH - 1), F.col("end_date"))
    return pieces.select("user_id", "feed", F.col("first").alias("start_date"), last.alias("end_date"),
                         (F.datediff(last, "first") + 1).cast("int").alias("days"))


def member_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a member's days wait for the first good pull that reports them, by feed.

    Days before the member's first good pull were filled in later, so they only count as backfilled. Medians
    are exact and kept as counts of delays, so no task gathers a member's pulls.
    """
    staging, landed, reported = Staging(spark, "latency"), responses(spark, data_dir), []
    for feed in FEEDS:
        parsed = staging.write(parse_feed(landed, feed), feed)
        day = utc_date(F.col("measured_at")) if feed == "weight" else F.col("date")
        found = feed_rows(parsed, feed).select("user_id", "pulled_at", day.alias("day"))
        pulls = parsed.select("user_id", "pulled_at", F.lit(None).cast("date").alias("day"))  # also those without rows
        good = without_failed(found.union(pulls).distinct(), parsed)
        reported.append(good.groupBy("user_id", "day").agg(F.min("pulled_at").alias("first")).withColumn("feed", F.lit(feed)))
    days = reduce(DataFrame.unionByName, reported)  # at most one row for each member, feed and day
    began = utc_date(F.min("first").over(Window.partitionBy("user_id", "feed")))
    delay = F.when(F.col("day") >= F.col("began"), F.datediff(utc_date(F.col("first")), "day"))
    return (days.withColumn("began", began).where(F.col("day").isNotNull()).withColumn("delay", delay).groupBy("user_id", "feed")
            .agg(F.count("*").alias("days"), F.count_if(F.col("delay").isNull()).alias("backfilled"),
                 F.percentile("delay", F.lit(0.5)).alias("median_delay"), F.max("delay").cast("int").alias("max_delay")))
