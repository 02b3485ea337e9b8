"""Streaming de-duplication of landed responses and a per-hour pull monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.time import utc_date, utc_hour
from pulsegrid.schemas import RESPONSES_SCHEMA
from pulsegrid.session import with_writer_settings
from pulsegrid.streaming.ledger import _in, _months
from pulsegrid.streaming.source import landed_stream, run_batches

_BY_DAY = T.StructType([*RESPONSES_SCHEMA, T.StructField("day", T.StringType())])


@with_writer_settings
def stream_dedupe(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Append each landed response once to the table at ``out_path``, however late or often it lands.

    Copies are identical rows, so they share landed_at. The table is partitioned
    by landing day, and a batch is compared with the ids of its own days only:
    nothing is forgotten, no state grows, and a repeated batch adds nothing.
    """
    day = F.coalesce(F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd"), F.lit("none"))

    def written() -> DataFrame:
        return spark.read.schema(_BY_DAY).parquet(out_path)

    def apply(batch: DataFrame, _: int) -> None:
        new = batch.dropDuplicates(["response_id"]).withColumn("day", day)
        days = _months(new, "day")
        if days:
            known = written().where(_in("day", days)).select("response_id")
            new.join(known, "response_id", "left_anti").hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(out_path)

    empty = spark.createDataFrame([], _BY_DAY)
    empty.write.mode("append").partitionBy("day").parquet(out_path)  # so that the first batch finds a table
    run_batches(landed_stream(spark, landing_dir, files_per_batch), checkpoint, apply)
    return written().drop("day")


@with_writer_settings
def stream_pull_monitor(spark: SparkSession, landing_dir: str, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Responses, transport errors and members per feed and UTC hour of pull time, kept current.

    Each batch appends one compact fact per landed response, partitioned by the
    pull's UTC day, then recounts only the days the batch touched, with exact
    distinct counts; copies and replayed batches cannot double-count.
    """
    facts_path, result_path = f"{work_dir}/facts", f"{work_dir}/monitor"

    def apply(batch: DataFrame, _: int) -> None:
        facts = batch.select(
            "feed", utc_hour(F.col("pulled_at")).alias("window_start"), "response_id", "user_id",
            (F.col("http_status") != 200).alias("http_error"),
            F.date_format(utc_date(F.col("pulled_at")), "yyyy-MM-dd").alias("day"),
        )
        days = _months(facts, "day")
        if not days:
            return
        facts.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(facts_path)
        all_facts = spark.read.parquet(facts_path).where(_in("day", days))
        counts = all_facts.groupBy("day", "feed", "window_start").agg(
            F.count_distinct("response_id").alias("responses"),
            F.count_distinct(F.when(F.col("http_error"), F.col("response_id"))).alias("http_errors"),
            F.count_distinct("user_id").alias("members"),
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(result_path)

    run_batches(landed_stream(spark, landing_dir, files_per_batch), f"{work_dir}/checkpoint", apply)
    return spark.read.parquet(result_path).select("feed", "window_start", "responses", "http_errors", "members")


# Reference SQL (DuckDB, over views named after the tables) stating what the monitor ends with.

STREAM_PULL_MONITOR_SQL = """
SELECT feed, time_bucket(INTERVAL 1 HOUR, pulled_at) AS window_start, count(DISTINCT response_id) AS responses,
       count(DISTINCT response_id) FILTER (WHERE http_status <> 200) AS http_errors,
       count(DISTINCT user_id) AS members
FROM responses GROUP BY ALL
"""
