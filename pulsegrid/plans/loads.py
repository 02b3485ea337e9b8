"""Loading landed pulls into the stored feed tables.

A load stages its work under a fresh folder, so each step reads a written
table rather than re-running the JSON parsing, and lost executors only cost
the tasks of the current step:

1. parse the feed's responses once and stage the compact parsed rows;
2. quarantine the failed pulls with their reason;
3. build the batch from the good pulls and stage it;
4. write new versions of only the months the batch touches: stored rows of those
   months whose key is not in the batch, plus the batch;
5. write a report beside the rejects: the batch rows, the final table rows and, for weight, the groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.extract import feed_rows
from pulsegrid.operators.merge import latest_pull_rows, newest_pull_rows, stamp, upsert
from pulsegrid.operators.pulls import failed_pulls, good_responses, parse_feed
from pulsegrid.plans.common import path, responses
from pulsegrid.schemas import STORED_FILES, TABLES, TableDef
from pulsegrid.session import new_work_dir, with_writer_settings
from pulsegrid.sources.tables import (
    MONTH, adopt_table, empty_table, month_of, read_partitioned, read_table, write_table,
)

REPORT = "feed string, batch_rows long, total_rows long, groups long"


class FailedPullError(RuntimeError):
    """Raised by a strict load when any pull of the batch failed."""


@dataclass
class LoadResult:
    feed: str
    table: DataFrame
    rejects: DataFrame
    report: DataFrame
    batch_rows: int
    total_rows: int
    groups: int | None
    months: list[str]


def select_batch(good: DataFrame, feed: str, per: str = "key", stamp_at: Column | None = None) -> DataFrame:
    """Rows a load takes from the good pulls, stamped with their pull time.

    ``per="key"``: for each key, the rows of the newest good pull holding it
    (a full load of every landed pull). ``per="member"``: all rows of each
    member's newest good pull (one incremental load per member).
    """
    tdef = TABLES[feed]
    rows = feed_rows(good, feed)
    if per == "key":
        chosen = latest_pull_rows(rows, tdef.keys)
    elif per == "member":
        chosen = newest_pull_rows(rows, good.select("user_id", "pulled_at"))
    else:
        raise ValueError(f"per must be 'key' or 'member', not {per!r}")
    return stamp(chosen, tdef.names, stamp_at)


def merged_months(spark: SparkSession, batch: DataFrame, table_path: str, tdef: TableDef) -> tuple[list[str | None], DataFrame]:
    """The months that a written batch touches, and the table's rows of those months once it is merged in.

    The months are a handful of values, whatever the batch size. Rows with a null date form a month of their own (None).
    """
    touched = [r[0] for r in batch.select(month_of(tdef)).distinct().collect()]
    current = read_partitioned(spark, table_path, tdef)
    if current is None:
        return touched, batch.select(*tdef.names)
    in_touched = F.col(MONTH).isin([m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col(MONTH).isNull()
    return touched, upsert(current.where(in_touched).select(*tdef.names), batch, tdef.keys)


@with_writer_settings
def load_feed(
    spark: SparkSession,
    landed: DataFrame,
    feed: str,
    table_path: str,
    work_dir: str,
    per: str = "key",
    on_error: str = "quarantine",
    stamp_at: Column | None = None,
) -> LoadResult:
    """Load one feed's landed responses into the table at ``table_path``.

    ``on_error="quarantine"`` voids failed pulls and loads the rest;
    ``on_error="fail"`` raises before anything is written when any pull failed.
    ``stamp_at`` overrides the ``ingested_at`` stamp (the pull time by default).
    """
    tdef = TABLES[feed]
    stage = f"{work_dir}/{feed}"

    parse_feed(landed, feed).write.mode("overwrite").parquet(f"{stage}/parsed")
    parsed = spark.read.parquet(f"{stage}/parsed")

    failed_pulls(parsed).write.mode("overwrite").parquet(f"{stage}/rejects")
    rejects = spark.read.parquet(f"{stage}/rejects")
    if on_error == "fail" and not rejects.isEmpty():
        raise FailedPullError(f"{feed}: {rejects.count()} pulls failed; nothing was written")

    good = good_responses(parsed)
    select_batch(good, feed, per, stamp_at).write.mode("overwrite").parquet(f"{stage}/batch")
    batch = spark.read.parquet(f"{stage}/batch")
    groups = None
    if feed == "weight":
        groups = good.agg(F.sum("n_groups")).first()[0] or 0

    if read_partitioned(spark, table_path, tdef) is None:
        write_table(empty_table(spark, tdef), table_path, tdef)
    touched, merged = merged_months(spark, batch, table_path, tdef)
    if touched:
        write_table(merged, table_path, tdef)

    table = read_table(spark, table_path, tdef)
    batch_rows, total_rows = batch.count(), table.count()
    spark.createDataFrame([(feed, batch_rows, total_rows, groups)], REPORT).write.mode("overwrite").parquet(f"{stage}/report")
    report = spark.read.schema(REPORT).parquet(f"{stage}/report")
    return LoadResult(feed, table, rejects, report, batch_rows, total_rows, groups, touched)


def ingest(spark: SparkSession, data_dir: str, feed: str, per: str = "key",
           first_load: bool = False) -> LoadResult:
    """Full load of a data folder's landed pulls into a copy of its stored table."""
    work = new_work_dir(spark, f"ingest-{feed}")
    table_path = f"{work}/{feed}_table"
    if not first_load:
        adopt_table(spark, path(data_dir, STORED_FILES[feed]), TABLES[feed], table_path)
    return load_feed(spark, responses(spark, data_dir), feed, table_path, work, per=per)


def ingest_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored steps table after loading every landed steps pull (newest pull wins per key)."""
    return ingest(spark, data_dir, "steps").table


def ingest_heart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored resting heart rate table after loading every landed heart pull."""
    return ingest(spark, data_dir, "heart").table


def ingest_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sleep table after loading every landed sleep pull."""
    return ingest(spark, data_dir, "sleep").table


def ingest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weigh-in table after loading every landed weight pull."""
    return ingest(spark, data_dir, "weight").table


def first_load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps table created from landed responses when no stored table exists yet."""
    return ingest(spark, data_dir, "steps", first_load=True).table


def upsert_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored steps after merging each member's newest good steps pull by date."""
    return ingest(spark, data_dir, "steps", per="member").table


def upsert_heart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored heart rates after merging each member's newest good heart pull by date."""
    return ingest(spark, data_dir, "heart", per="member").table


def upsert_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sleep after merging each member's newest good sleep pull by date, nulls included."""
    return ingest(spark, data_dir, "sleep", per="member").table


def upsert_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weigh-ins after merging each member's newest good weight pull by instant."""
    return ingest(spark, data_dir, "weight", per="member").table
