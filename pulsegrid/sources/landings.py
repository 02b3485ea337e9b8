"""Landed responses in a store split by feed and landing day, so that a load reads only its own files.

Feed names become folder names, in which some file systems lose case or white space, so the column
itself stays in the files. Adding responses appends files to their own days and leaves all others alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.time import utc_date
from pulsegrid.schemas import RESPONSES_SCHEMA
from pulsegrid.session import Staging, with_writer_settings
from pulsegrid.sources.responses import without_copies

BY_FEED, BY_DAY = "of_feed", "landed_on"
STORED = T.StructType([*RESPONSES_SCHEMA, T.StructField(BY_FEED, T.StringType()), T.StructField(BY_DAY, T.StringType())])


@with_writer_settings
def store_landings(responses: DataFrame, path: str) -> None:
    """Add `responses` to the store at `path`, each response_id once.

    Copies share their landing time, so a batch is compared only with the ids of its own feeds and days.
    Responses that are there already change nothing, whatever stopped an earlier run.
    """
    spark = responses.sparkSession
    spark.createDataFrame([], STORED).write.mode("append").partitionBy(BY_FEED, BY_DAY).parquet(path)  # so that there is a table
    staging = Staging(spark, "repeated")
    new = without_copies(responses, staging).withColumns(
        {BY_FEED: F.col("feed"), BY_DAY: F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd")})
    days = [r[0] for r in responses.select(F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd")).distinct().collect()]
    known = spark.read.schema(STORED).parquet(path).where(F.col(BY_DAY).isin(days) | F.col(BY_DAY).isNull())
    (new.join(known.select("response_id"), "response_id", "left_anti").select(*STORED.names)
     .hint("rebalance", BY_FEED, BY_DAY)  # whole days in one file, but large ones in several
     .write.mode("append").option("compression", "zstd").partitionBy(BY_FEED, BY_DAY).parquet(path))
    staging.clear()


def read_landings(spark: SparkSession, path: str, feed: str | None = None, since: dt.date | None = None) -> DataFrame:
    """The stored responses, or those of one feed, or those landed from a UTC day on; other files aren't read."""
    rows = spark.read.schema(STORED).parquet(path)
    if feed is not None:
        rows = rows.where(F.col(BY_FEED) == feed)
    if since is not None:
        rows = rows.where(F.col(BY_DAY) >= since.isoformat())
    return rows.select(*RESPONSES_SCHEMA.names)
