"""The landed-responses table: one row per HTTP response, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions import variant as V
from pulsegrid.schemas import MEMBERS_SCHEMA, RESPONSES_SCHEMA
from pulsegrid.session import Staging


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses with the declared landing schema (never an inferred one)."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MEMBERS_SCHEMA).parquet(path)



def dedupe(responses: DataFrame) -> DataFrame:
    """One row per response_id.

    Rows sharing a response_id are landed copies, equal in every column, so
    any one may be kept. Different ids with equal content all stay.
    """
    return responses.dropDuplicates(["response_id"])


def without_copies(responses: DataFrame, staging: Staging) -> DataFrame:
    """As `dedupe`, for jobs that need whole bodies: only responses that landed more than once are shuffled.

    Their ids are few and written first, so that Spark knows their size when it chooses how to join.
    """
    repeated = responses.groupBy("response_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("response_id").alias("_repeated"))
    ids = staging.write(repeated, "repeated")
    same = F.col("response_id").eqNullSafe(F.col("_repeated"))
    return responses.join(ids, same, "left_anti").unionByName(dedupe(responses.join(ids, same, "left_semi")))


def scan(responses: DataFrame) -> DataFrame:
    """Per distinct response: the stored columns plus whether the body is JSON and its length."""
    body = F.col("body")
    return V.with_json(dedupe(responses)).select(
        "response_id", "user_id", "feed", "pulled_at", "landed_at", "request_date", "http_status",
        F.when(body.isNotNull(), F.col("json").isNotNull()).alias("is_json"),
        F.char_length(body).alias("body_chars"),
    )


# Landing-schema rules, in the order they are reported.
VALIDATION_RULES = (
    "unknown_feed",
    "missing_request_date",
    "unexpected_request_date",
    "bad_status",
    "null_body",
    "landed_before_pulled",
)


def validation_problems(responses: DataFrame) -> DataFrame:
    """Per distinct response, the array of landing-schema rules it breaks (possibly empty)."""
    feed = F.col("feed")
    daily = feed.isin("steps", "heart", "sleep")
    checks = [
        ~F.coalesce(feed.isin("steps", "heart", "sleep", "weight"), F.lit(False)),
        F.coalesce(daily, F.lit(False)) & F.col("request_date").isNull(),
        F.coalesce(feed == "weight", F.lit(False)) & F.col("request_date").isNotNull(),
        ~F.coalesce(F.col("http_status").between(100, 599), F.lit(False)),
        F.col("body").isNull(),
        F.coalesce(F.col("landed_at") < F.col("pulled_at"), F.lit(False)),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, VALIDATION_RULES)]),
        lambda x: x.isNotNull(),
    )
    return dedupe(responses).withColumn("reasons", reasons)
