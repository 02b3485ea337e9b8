"""What is kept, and for how long: tidying stored tables after many loads, and erasing members who left."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import month_start, utc_date
from pulsegrid.operators.pulls import good_responses, parse_feed
from pulsegrid.plans.common import path, responses, stored
from pulsegrid.plans.loads import merged_months, select_batch
from pulsegrid.schemas import FEEDS, STORED_FILES, TABLES
from pulsegrid.session import Staging, new_work_dir, with_writer_settings
from pulsegrid.sources.tables import MONTH
from pulsegrid.sources.upkeep import KeptTable

DAYS_AWAY = 180
PERSONAL_TABLES = ("responses", "members", *STORED_FILES.values())
FINISHED = "table_name string, folder string"


def load_by_month(spark: SparkSession, landed: DataFrame, feed: str, table: KeptTable, months: list[dt.date]) -> None:
    """Load a feed's landed pulls into `table`, one load for each month of pulls (its first day, in UTC) in `months`."""
    staging, tdef = Staging(spark, f"monthly-{feed}"), table.tdef
    # files that each cover a stretch of time, so that a month's load reads only its own
    good = staging.write(good_responses(parse_feed(landed, feed)).repartitionByRange("pulled_at"), "good")
    for month in months:
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
        end = (start + dt.timedelta(days=31)).replace(day=1)
        pulls = good.where((F.col("pulled_at") >= start) & (F.col("pulled_at") < end))
        batch = staging.write(select_batch(pulls, feed), "batch")
        touched, merged = merged_months(spark, batch, table.path, tdef)
        table.load(merged if touched else None)
    staging.clear()


def maintain_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by feed and month in the two versions that are kept after monthly loads and a tidying.

    The report is read from the tidied tables: `rows` in the current version, `previous_rows` in the one before the last load.
    """
    landed, work, counts = responses(spark, data_dir), new_work_dir(spark, "kept-tables"), []
    months = sorted(r[0] for r in landed.select(month_start(utc_date(F.col("pulled_at")))).distinct().collect())
    for feed in FEEDS:
        table = KeptTable(spark, f"{work}/{feed}_table", TABLES[feed])
        table.load(stored(spark, data_dir, feed))
        load_by_month(spark, landed, feed, table, months)
        table.tidy()
        for rows, now in ((table.current(), 1), (table.previous(), 0)):
            if rows is not None:
                counts.append(rows.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(F.count("*").alias("n"))
                              .select(F.lit(feed).alias("feed"), F.to_date(F.concat(MONTH, F.lit("-01"))).alias("month"),
                                      (F.col("n") * now).alias("rows"), (F.col("n") * (1 - now)).alias("previous_rows")))
    return reduce(DataFrame.union, counts).groupBy("feed", "month").agg(*(F.sum(c).alias(c) for c in ("rows", "previous_rows")))


def members_away(landed: DataFrame, days: int = DAYS_AWAY) -> DataFrame:
    """(user_id) of members whose last pull began more than `days` times 24 hours before the newest of all."""
    last = landed.groupBy("user_id").agg(F.max(F.unix_micros("pulled_at")).alias("last"))
    newest = last.agg(F.max("last")).first()[0]
    return last.where(F.lit(newest) - F.col("last") > days * 86_400_000_000).select("user_id")


@with_writer_settings
def erase(spark: SparkSession, tables: dict[str, str], gone: DataFrame, target: str) -> DataFrame:
    """Write `tables` (Parquet paths by name) to `target` without any row of the members in `gone` (user_id); report both counts.

    All other rows and columns stay as they are. Each table counts as done once it is entered in `target`'s list,
    so an erasure that was stopped goes on where it was when it is called again. No file in `target` ever holds an
    erased member. `erased_table` finds the new tables; the old ones are for their owner to delete.
    """
    gone = gone.select("user_id").distinct().persist()  # kept by executors, not in a file
    gone.count()  # so that Spark knows its size when it chooses how to join
    spark.createDataFrame([], FINISHED).write.mode("append").parquet(f"{target}/finished")  # so that there is a list
    done = {r.table_name for r in spark.read.schema(FINISHED).parquet(f"{target}/finished").collect()}
    report = []
    for name, source in tables.items():
        table = spark.read.parquet(source)
        if name not in done:
            folder = f"{target}/{name}-{uuid.uuid4().hex[:12]}"
            table.join(gone, "user_id", "left_anti").select(*table.columns).write.parquet(folder)
            spark.createDataFrame([(name, folder)], FINISHED).coalesce(1).write.mode("append").parquet(f"{target}/finished")
        rows = table.select("user_id").join(gone, "user_id", "left_semi").groupBy("user_id").count()
        members, erased = rows.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
        report.append((name, members, erased, erased_table(spark, target, name).count()))
    gone.unpersist()
    return spark.createDataFrame(report, "table_name string, members_erased long, rows_erased long, rows_kept long")


def erased_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table that `erase` has written to `target`."""
    finished = spark.read.schema(FINISHED).parquet(f"{target}/finished").where(F.col("table_name") == name)
    return spark.read.parquet(finished.agg(F.min("folder")).first()[0])


def erase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase members without a pull for half a year from the landed responses, the members and the stored tables."""
    tables = {name: path(data_dir, name) for name in PERSONAL_TABLES}
    return erase(spark, tables, members_away(responses(spark, data_dir)), new_work_dir(spark, "erased"))
