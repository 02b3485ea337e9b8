"""Jobs on the stored tables themselves: conforming, round trips, audits, merge previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import month_start, utc_date
from pulsegrid.operators import extract as X
from pulsegrid.operators.daily import daily_health as daily_view
from pulsegrid.operators.merge import newest_pull_rows, retained_rows as anti_keys
from pulsegrid.operators.pulls import good_responses, parse_feed
from pulsegrid.plans.common import path, responses, stored
from pulsegrid.plans.feeds import extract_steps
from pulsegrid.plans.loads import load_feed, select_batch
from pulsegrid.schemas import FEEDS, SLEEP, STEPS, STORED_FILES, TABLES
from pulsegrid.session import new_work_dir, with_writer_settings
from pulsegrid.sources.tables import adopt_table, conform, read_table, write_table


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sleep table with exactly its declared columns, order and types."""
    return conform(spark.read.parquet(path(data_dir, STORED_FILES["sleep"])), SLEEP)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored steps table written month-partitioned and key-sorted, then read back."""
    table_path = f"{new_work_dir(spark, 'roundtrip')}/steps_table"
    write_table(stored(spark, data_dir, "steps"), table_path, STEPS)
    return read_table(spark, table_path, STEPS)


AUDITED = (("steps_daily", "steps"), ("heart_daily", "heart"), ("sleep_daily", "sleep"), ("weight_log", "weight"))


def _audit(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    # Identical rows collapse first (NULLs group together), then keys, then the table.
    rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    by_key = rows.groupBy(*keys).agg(F.sum("_n").alias("_kn"), F.count("*").alias("_distinct"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return by_key.agg(
        F.sum("_kn").alias("rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("_kn"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(~null_key & (F.col("_kn") >= 2), 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(~null_key, F.col("_kn") - 1)), F.lit(0)).alias("extra_rows"),
        F.coalesce(F.sum(F.col("_kn") - F.col("_distinct")), F.lit(0)).alias("exact_copies"),
    ).select(F.lit(name).alias("table_name"), *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("rows", "null_keys", "repeated_keys", "extra_rows", "exact_copies")])


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, repeated keys and exact copies in each stored table."""
    return reduce(DataFrame.unionByName, [
        _audit(stored(spark, data_dir, feed), name, TABLES[feed].keys) for name, feed in AUDITED])


def retained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored steps rows a load of all good steps pulls leaves untouched."""
    return anti_keys(stored(spark, data_dir, "steps"), extract_steps(spark, data_dir), STEPS.keys)


def _batches(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    r = responses(spark, data_dir)
    out = {}
    for feed in FEEDS:
        good = good_responses(parse_feed(r, feed))
        out[feed] = (good, select_batch(good, feed))
    return out


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month partitions each feed's full load rewrites, with the batch rows going to each."""
    parts = []
    for feed, (_, batch) in _batches(spark, data_dir).items():
        col = TABLES[feed].time_col
        d = utc_date(F.col(col)) if col == "measured_at" else F.col(col)
        parts.append(batch.select(F.lit(feed).alias("feed"), month_start(d).alias("month"), "user_id"))
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "month").agg(
        F.count("*").alias("batch_rows"), F.count_distinct("user_id").alias("members"))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows a full load takes from winning pulls, the table size after it, weight groups.

    Computed as one distributed plan without writing: the final size is the
    retained stored rows plus the batch.
    """
    parts = []
    for feed, (good, batch) in _batches(spark, data_dir).items():
        tdef = TABLES[feed]
        kept = anti_keys(stored(spark, data_dir, feed), batch, tdef.keys)
        tag = F.lit(feed).alias("feed")
        parts.append(batch.select(tag, F.lit(1).alias("b"), F.lit(1).alias("t"), F.lit(None).cast("bigint").alias("g")))
        parts.append(kept.select(tag, F.lit(0).alias("b"), F.lit(1).alias("t"), F.lit(None).cast("bigint").alias("g")))
        if feed == "weight":
            parts.append(good.select(tag, F.lit(0).alias("b"), F.lit(0).alias("t"), F.col("n_groups").cast("bigint").alias("g")))
    agg = reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.sum("b").cast("bigint").alias("batch_rows"), F.sum("t").cast("bigint").alias("total_rows"),
        F.sum("g").alias("groups"))
    return agg.withColumn("groups", F.when(F.col("feed") == "weight", F.coalesce(F.col("groups"), F.lit(0))))


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and day: how re-pulls revised the step count."""
    rows = extract_steps(spark, data_dir)
    per_pull = rows.groupBy("user_id", "date", "pulled_at").agg(F.max("steps").alias("mx"))
    per_key = per_pull.groupBy("user_id", "date").agg(
        F.count("*").alias("pulls"),
        F.min_by("mx", "pulled_at").alias("first_steps"),
        F.max_by("mx", "pulled_at").alias("final_steps"),
    )
    distinct = rows.select("user_id", "date", "steps").distinct().groupBy("user_id", "date").agg(
        F.count("*").alias("distinct_values"))
    return per_key.join(distinct, ["user_id", "date"]).select(
        "user_id", "date", "pulls", "distinct_values", "first_steps", "final_steps",
        (F.col("distinct_values") > 1).alias("revised"),
        (F.col("final_steps") - F.col("first_steps")).alias("change"),
    )


def weight_source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weigh-ins that the member's newest good full-history pull no longer contains."""
    good = good_responses(parse_feed(responses(spark, data_dir), "weight"))
    newest = good.groupBy("user_id").agg(F.max("pulled_at").alias("last_pulled_at"))
    rows = newest_pull_rows(X.weight_rows(good), good.select("user_id", "pulled_at"))
    w = stored(spark, data_dir, "weight").join(newest, "user_id").where(
        F.col("measured_at") < F.col("last_pulled_at"))
    return w.join(rows.select("user_id", "measured_at"), ["user_id", "measured_at"], "left_anti").select(
        "user_id", "measured_at", "weight_kg", "grpid", "last_pulled_at")


@with_writer_settings
def refresh_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: load all four feeds into their tables, then publish the daily health view."""
    work = new_work_dir(spark, "refresh")
    landed = responses(spark, data_dir)
    tables = {}
    for feed in FEEDS:
        table_path = f"{work}/{feed}_table"
        adopt_table(spark, path(data_dir, STORED_FILES[feed]), TABLES[feed], table_path)
        tables[feed] = load_feed(spark, landed, feed, table_path, work).table
    view_path = f"{work}/daily_health"
    daily_view(tables["weight"], tables["steps"], tables["heart"], tables["sleep"], ordered=False) \
        .write.mode("overwrite").parquet(view_path)
    return spark.read.parquet(view_path).orderBy(F.col("date").desc(), F.col("user_id"))



# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

CONFORM_SCHEMA_SQL = """
SELECT user_id::BIGINT AS user_id, date::DATE AS date, minutes_asleep::INT AS minutes_asleep,
       minutes_in_bed::INT AS minutes_in_bed, efficiency::INT AS efficiency, minutes_deep::INT AS minutes_deep,
       minutes_light::INT AS minutes_light, minutes_rem::INT AS minutes_rem, minutes_wake::INT AS minutes_wake,
       ingested_at
FROM sleep_daily
"""

TABLE_ROUNDTRIP_SQL = "SELECT user_id, date, steps, ingested_at FROM steps_daily"


def _audit_sql(table: str, keys: str) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys.split(", "))
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE {null_key}) AS null_keys,
       (SELECT count(*) FROM (SELECT {keys} FROM {table} WHERE NOT ({null_key}) GROUP BY ALL HAVING count(*) >= 2)) AS repeated_keys,
       count(*) FILTER (WHERE NOT ({null_key})) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table} WHERE NOT ({null_key}))) AS extra_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_copies
FROM {table}"""


STORED_TABLE_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("steps_daily", "user_id, date"),
    _audit_sql("heart_daily", "user_id, date"),
    _audit_sql("sleep_daily", "user_id, date"),
    _audit_sql("weight_log", "user_id, measured_at"),
])
