"""What loads did to the stored tables, pull by pull, and what a refresh changes in the daily view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.time import utc_date
from pulsegrid.operators.daily import with_local_date
from pulsegrid.operators.extract import feed_rows
from pulsegrid.operators.pulls import good_responses, parse_feed
from pulsegrid.plans.common import responses, stored
from pulsegrid.plans.daily import daily_health
from pulsegrid.plans.storage import refresh_daily_health
from pulsegrid.schemas import DAILY_VIEW_COLUMNS, FEEDS, TABLES
from pulsegrid.session import Staging

SAME_WEIGHT = 1e-9  # relative difference up to which two weights are equal


def pull_history(good: DataFrame, table: DataFrame, feed: str) -> DataFrame:
    """Each good pull of a feed with the rows it brought and the size of the member's table after it.

    For each key, a pull replaces the rows of the pull before it, or the stored rows if it is the first, so
    its change is the difference of both counts. Changes add up over time: within a day, and over the
    sums of earlier days, so that an account polled all day long is many small groups.
    """
    keys = list(TABLES[feed].keys)
    time = keys[1]
    held = feed_rows(good, feed).groupBy(*keys, "pulled_at").agg(F.count("*").alias("rows"))
    first = table.where(F.col(time).isNotNull()).groupBy(*keys).agg(F.count("*").alias("stored"))
    before = F.lag("rows").over(Window.partitionBy(*keys).orderBy("pulled_at"))
    changes = (held.withColumn("before", before).join(first, keys, "left")
               .select("user_id", "pulled_at", "rows", (F.col("rows") - F.coalesce("before", "stored", F.lit(0))).alias("change"), F.lit(0).alias("groups")))
    groups = F.col("n_groups") if feed == "weight" else F.lit(0)
    none = good.select("user_id", "pulled_at", F.lit(0).alias("rows"), F.lit(0).alias("change"), groups.alias("groups"))
    pulls = (changes.union(none).groupBy("user_id", "pulled_at")
             .agg(*(F.sum(c).alias(c) for c in ("rows", "change", "groups"))).withColumn("day", utc_date(F.col("pulled_at"))))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (pulls.groupBy("user_id", "day").agg(F.sum("change").alias("change"))
            .select("user_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("earlier")))
    own = table.groupBy("user_id").agg(F.count("*").alias("stored"))
    so_far = Window.partitionBy("user_id", "day").orderBy("pulled_at").rowsBetween(Window.unboundedPreceding, 0)
    return (pulls.withColumn("today", F.sum("change").over(so_far)).join(days, ["user_id", "day"]).join(own, "user_id", "left")
            .select("user_id", F.lit(feed).alias("feed"), "pulled_at", F.col("rows").alias("batch_rows"),
                    (F.coalesce("stored", F.lit(0)) + F.col("earlier") + F.col("today")).alias("total_rows"),
                    (F.col("groups") if feed == "weight" else F.lit(None)).cast("long").alias("groups")))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report of every load: each good pull's rows, weight groups and the size of the member's table after it."""
    staging, landed = Staging(spark, "load-history"), responses(spark, data_dir)
    reports = []
    for feed in FEEDS:
        good = staging.write(good_responses(parse_feed(landed, feed)), feed)
        reports.append(pull_history(good, stored(spark, data_dir, feed), feed))
    report = staging.write(reduce(DataFrame.unionByName, reports), "report")
    staging.clear(keep=(report,))
    return report


def _close(a: Column, b: Column) -> Column:
    return (a == b) | (F.abs(a - b) <= SAME_WEIGHT * F.greatest(F.abs(a), F.abs(b)))


def view_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of each (user_id, date) of the daily view `after` that differs from `before`, and whether it is new.

    Days are compared as bags of rows. All rows of a day share its last weight, which may differ by a
    rounding error; the other columns must be equal, nulls included.
    """
    others = [c for c in DAILY_VIEW_COLUMNS if c != "weight_kg"]
    none = F.lit(None).cast("double")
    both = (before.select(*others, F.col("weight_kg").alias("old"), none.alias("new"), F.lit(1).alias("count"))
            .union(after.select(*others, none, "weight_kg", F.lit(-1))))
    rows = both.groupBy(*others).agg(F.sum("count").alias("count"), F.max("old").alias("old"), F.max("new").alias("new"))
    days = rows.groupBy("user_id", "date").agg(F.max(F.col("count") != 0).alias("differs"), F.max("old").alias("old"), F.max("new").alias("new"))
    old = F.col("old")
    changed = days.where(F.col("differs") | ~F.coalesce(_close(old, F.col("new")), F.lit(False))).select(
        "user_id", "date", F.when(old.isNull(), "added").otherwise("changed").alias("change"))
    return after.select(*DAILY_VIEW_COLUMNS).join(changed, ["user_id", "date"]).select(*DAILY_VIEW_COLUMNS, "change")


def daily_health_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days that a refresh adds to the daily view or changes in it, written as a table for its consumers."""
    changes = view_changes(daily_health(spark, data_dir), refresh_daily_health(spark, data_dir))
    return Staging(spark, "view-changes").write(changes, "changes")


DAY = ("user_id", "date")
DAILY_VALUES = {feed: [c for c in TABLES[feed].measures if c in DAILY_VIEW_COLUMNS] for feed in ("steps", "heart", "sleep")}


def _in_time(*keys: str) -> Window:
    """Events of a key in order of time; what was stored before any pull (no time) comes first."""
    return Window.partitionBy(*keys).orderBy("at")


def _events(good: DataFrame, table: DataFrame, feed: str) -> DataFrame:
    """The feed's stored rows and those of each good pull, with the pull's time as `at` (null: stored)."""
    columns = [c for c in TABLES[feed].names if c != "ingested_at"]
    loaded = feed_rows(good, feed).select(*columns, F.col("pulled_at").alias("at"))
    return table.select(*columns, F.lit(None).cast("timestamp").alias("at")).union(loaded)


def _daily_states(events: DataFrame, feed: str) -> DataFrame:
    """(user_id, date, at, <feed>): the rows that a day has from `at` on, each time they change.

    A pull holds a day once, or a few times over, so the lists are short.
    """
    rows = F.array_sort(F.collect_list(F.struct(*DAILY_VALUES[feed]))).alias(feed)
    states = events.where("date is not null").groupBy(*DAY, "at").agg(rows)
    return states.withColumn("before", F.lag(feed).over(_in_time(*DAY))).where(~F.col(feed).eqNullSafe(F.col("before"))).drop("before")


def _weight_states(events: DataFrame) -> DataFrame:
    """(user_id, date, at, weight): each change of a local day's last reading.

    Loads never take a reading away, so a pull counts only if it holds the latest instant so far.
    """
    last = (with_local_date(events).groupBy(*DAY, "at").agg(F.max(F.struct("measured_at", "grpid", "weight_kg")).alias("last"))
            .select(*DAY, "at", "last.*"))
    return (last.withColumn("latest", F.max("measured_at").over(_in_time(*DAY))).where("measured_at = latest")
            .withColumn("before", F.lag("weight_kg").over(_in_time(*DAY)))
            .where(~F.coalesce(F.col("weight_kg") == F.col("before"), F.lit(False))).select(*DAY, "at", F.col("weight_kg").alias("weight")))


def view_history(events: dict[str, DataFrame]) -> DataFrame:
    """The daily view's rows with the time each state of a day held: `valid_from` (null: before any pull) to `valid_to`.

    `events` has each feed's rows by the time `at` which they were loaded. Changes of the four feeds are put in
    one order per member and day, and each takes over what the other feeds had. So the work grows with the
    changes, and a day that is pulled again and again without news stays one row.
    """
    feeds = [*DAILY_VALUES, "weight"]
    states = {feed: _weight_states(events[feed]) if feed == "weight" else _daily_states(events[feed], feed) for feed in feeds}
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), states.values())
    at_once = changes.groupBy(*DAY, "at").agg(*(F.first(f, ignorenulls=True).alias(f) for f in feeds))
    known = at_once.select(*DAY, "at", *(F.last(f, ignorenulls=True).over(_in_time(*DAY)).alias(f) for f in feeds)).where("weight is not null")

    def rows_of(feed: str) -> Column:  # a day that the feed lacks has one row of nulls
        kind = dict(states[feed].dtypes)[feed]
        return F.coalesce(feed, F.array(F.struct(*(F.lit(None).alias(c) for c in DAILY_VALUES[feed]))).cast(kind))

    rows = F.flatten(F.transform(rows_of("steps"), lambda s: F.flatten(F.transform(rows_of("heart"), lambda h: F.transform(
        rows_of("sleep"), lambda z: F.struct(s.alias("s"), h.alias("h"), z.alias("z")))))))
    full = known.select(*DAY, "at", "weight", F.array_sort(rows).alias("rows"))
    before = F.lag(F.struct("weight", "rows")).over(_in_time(*DAY))
    same = F.coalesce(_close(F.col("weight"), F.col("before.weight")) & (F.col("rows") == F.col("before.rows")), F.lit(False))
    periods = full.withColumn("before", before).where(~same).withColumn("until", F.lead("at").over(_in_time(*DAY)))
    return (periods.select(*DAY, F.col("weight").alias("weight_kg"), F.inline("rows"), F.col("at").alias("valid_from"), F.col("until").alias("valid_to"))
            .select(*DAY, "weight_kg", "s.*", "h.*", "z.*", "valid_from", "valid_to").select(*DAILY_VIEW_COLUMNS, "valid_from", "valid_to"))


def daily_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that the daily view had while pulls were loaded, written as a table, so that past reports can be reproduced."""
    staging, landed = Staging(spark, "view-history"), responses(spark, data_dir)
    events = {feed: staging.write(_events(good_responses(parse_feed(landed, feed)), stored(spark, data_dir, feed), feed), feed) for feed in FEEDS}
    history = staging.write(view_history(events), "history")
    staging.clear(keep=(history,))
    return history
