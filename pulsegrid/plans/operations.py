"""Operational reports over the landed responses: pull health, freshness, delays, retention."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import compress
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import epoch_seconds, month_start, utc_date
from pulsegrid.operators.pulls import parse_feed, pull_verdicts
from pulsegrid.plans.common import members, responses
from pulsegrid.schemas import FEEDS
from pulsegrid.session import Staging, new_work_dir, with_writer_settings
from pulsegrid.sources.landings import read_landings, store_landings
from pulsegrid.sources.responses import dedupe, scan, validation_problems, without_copies


def pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pull of any feed: verdicts, distinct responses, HTTP errors and last landing."""
    r = responses(spark, data_dir)
    per_feed = [pull_verdicts(parse_feed(r, feed)) for feed in FEEDS]
    out = reduce(DataFrame.unionByName, per_feed)
    return out.withColumn("failed", F.col("transport_failed") | F.col("content_failed"))


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct response with its stored columns, whether the body is JSON and its length."""
    return scan(responses(spark, data_dir))


@with_writer_settings
def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses with landed copies removed, written as a table and read back."""
    staging, out = Staging(spark, "repeated"), f"{new_work_dir(spark, 'dedupe')}/responses"
    without_copies(responses(spark, data_dir), staging).write.option("compression", "zstd").parquet(out)
    staging.clear()
    return spark.read.parquet(out)


@with_writer_settings
def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses breaking the landing schema, with every rule broken; clean ones are kept apart."""
    out = f"{new_work_dir(spark, 'validate')}/responses"
    checked = validation_problems(responses(spark, data_dir)).withColumn(
        "quarantined", F.array_size("reasons") > 0)
    checked.write.mode("overwrite").partitionBy("quarantined").parquet(out)
    broken = spark.read.parquet(out).where(F.col("quarantined") == "true")
    return broken.select("response_id", "user_id", "feed", "reasons")


KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
FIELDS = "feed string, http_status int, path string, type string, responses long, occurrences long, first long, last long"
FIELDS_HELD = 100_000  # fields that a task counts before it passes them on
TEXT_AT_ONCE = 1_000_000  # characters of bodies that are open at a time


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def body_fields(bodies: list) -> dict[tuple[str, str], tuple[set[int], int]]:
    """For each (path, type) in parsed bodies: the places of the bodies that have it, and how often it occurs.

    The values of a path are taken together, over all bodies.
    """
    found: dict[tuple[str, str], tuple[set[int], int]] = {}
    held = [("$", bodies, list(range(len(bodies))))]
    while held:
        path, values, owners = held.pop()
        kinds = [KINDS[type(v)] for v in values]
        for kind in set(kinds):
            own = list(compress(owners, map(kind.__eq__, kinds)))
            known, times = found.get((path, kind), (set(), 0))  # names may hold dots, so two places can share a path
            found[path, kind] = known.union(own), times + len(own)
        elements, of, members = [], [], defaultdict(lambda: ([], []))
        for value, owner in zip(values, owners):
            if type(value) is dict:
                for name, inner in value.items():
                    into, whose = members[name]
                    into.append(inner)
                    whose.append(owner)
            elif type(value) is list:
                elements += value
                of += [owner] * len(value)
        held += [(f"{path}.{name}", *inner) for name, inner in members.items()]
        if elements:
            held.append((f"{path}[]", elements, of))
    return found


def _parsed(bodies: Iterable[tuple]) -> Iterator[dict[tuple, list]]:
    """Groups of JSON bodies, with their times, by feed and status; about `TEXT_AT_ONCE` characters each time."""
    groups, size = defaultdict(list), 0
    for feed, status, at, body in bodies:
        with suppress(ValueError, RecursionError):  # not JSON
            groups[feed, status].append((at, json.loads(body, parse_constant=_no_json)))
        size += len(body)
        if size > TEXT_AT_ONCE:
            yield groups
            groups, size = defaultdict(list), 0
    yield groups


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple, list] = {}

    def counted() -> pa.RecordBatch:
        rows = [(feed, status, path.encode(errors="replace").decode(), kind, *n) for (feed, status, path, kind), n in totals.items()]
        types = (pa.string(), pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in FIELDS.split(", ")])

    for batch in batches:
        for groups in _parsed(zip(*(batch.column(c).to_pylist() for c in ("feed", "http_status", "at", "body")))):
            for group, bodies in groups.items():
                bodies.sort(key=itemgetter(0))  # so that the first place is the earliest
                for field, (places, times) in body_fields([b for _, b in bodies]).items():
                    first, last = bodies[min(places)][0], bodies[max(places)][0]
                    total = totals.setdefault((*group, *field), [0, 0, first, last])
                    total[:] = total[0] + len(places), total[1] + times, min(total[2], first), max(total[3], last)
            if len(totals) > FIELDS_HELD:
                yield counted()
                totals = {}
    if totals:
        yield counted()


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and type that landed JSON bodies hold, by feed and status, to see a source's format change.

    A field's path starts at ``$``, with ``.name`` for a member of an object and ``[]`` for any element of an
    array. Tasks count the fields of their own bodies, so only a row for each field leaves them.
    """
    staging = Staging(spark, "payload-fields")
    bodies = without_copies(responses(spark, data_dir), staging).where(F.col("body").isNotNull())
    found = bodies.select("feed", "http_status", F.unix_micros("pulled_at").alias("at"), "body").mapInArrow(_count_fields, FIELDS)
    fields = staging.write(found.groupBy("feed", "http_status", "path", "type").agg(
        F.sum("responses").alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_pulled_at"), F.timestamp_micros(F.max("last")).alias("last_pulled_at")), "fields")
    staging.clear(keep=(fields,))
    return fields


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and feed: last pull, last good pull and failures since."""
    staging = Staging(spark, "freshness")
    p = staging.write(pulls(spark, data_dir), "pulls")  # read twice, and far smaller than the bodies
    last = p.groupBy("user_id", "feed").agg(
        F.max("pulled_at").alias("last_pulled_at"),
        F.max(F.when(~F.col("failed"), F.col("pulled_at"))).alias("last_good_at"),
        F.max("landed_last").alias("landed_last"),
    )
    failed = p.where(F.col("failed")).select("user_id", "feed", F.col("pulled_at").alias("_failed_at"))
    since = failed.join(last.select("user_id", "feed", "last_good_at"), ["user_id", "feed"]).where(
        F.col("last_good_at").isNull() | (F.col("_failed_at") > F.col("last_good_at"))
    ).groupBy("user_id", "feed").agg(F.count("*").alias("failed_since_good"))
    report = staging.write(last.join(since, ["user_id", "feed"], "left").select(
        "user_id", "feed", "last_pulled_at", "last_good_at",
        F.coalesce(F.col("failed_since_good"), F.lit(0)).cast("bigint").alias("failed_since_good"),
        "landed_last",
    ), "report")
    staging.clear(keep=(report,))
    return report


def pull_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day of pull time: pulls, failed pulls, responses and transport errors."""
    p = pulls(spark, data_dir).withColumn("day", utc_date(F.col("pulled_at")))
    return p.groupBy("feed", "day").agg(
        F.count("*").alias("pulls"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_pulls"),
        F.sum("responses").alias("responses"),
        F.sum("http_errors").alias("http_errors"),
        F.count_distinct("user_id").alias("members"),
    )


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many responses land late, and how late."""
    r = dedupe(responses(spark, data_dir)).withColumn(
        "delay", epoch_seconds(F.col("landed_at")) - epoch_seconds(F.col("pulled_at")))
    agg = r.groupBy("feed").agg(
        F.count("*").alias("responses"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative"),
        F.max("delay").alias("max_delay_s"),
    )
    return agg.withColumn("late_share", F.col("late_1h") / F.col("responses"))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment-month cohort and later month: members still syncing successfully."""
    m = members(spark, data_dir).select("user_id", month_start(utc_date(F.col("enrolled_at"))).alias("cohort"))
    sizes = m.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = responses(spark, data_dir).where(F.col("http_status") == 200).select(
        "user_id", month_start(utc_date(F.col("pulled_at"))).alias("month")).distinct()
    per = active.join(m, "user_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    return per.join(sizes, "cohort").select(
        "cohort", "month", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("share"))


def approx_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct members with a successful sync, from HyperLogLog++ sketches."""
    ok = responses(spark, data_dir).where(F.col("http_status") == 200).withColumn(
        "day", utc_date(F.col("pulled_at")))
    return ok.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).alias("active_estimate"),
        F.count("*").alias("responses"),
    )


def partition_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses put into a store split by feed and landing day, with what each part of it holds."""
    store = f"{new_work_dir(spark, 'landings')}/store"
    store_landings(responses(spark, data_dir), store)
    pull = F.struct("user_id", "pulled_at")
    return read_landings(spark, store).groupBy("feed", utc_date(F.col("landed_at")).alias("landed_on")).agg(
        F.count("*").alias("responses"), F.count_distinct("user_id").alias("members"), F.count_distinct(pull).alias("pulls"),
        F.sum(F.coalesce(F.char_length("body"), F.lit(0)).cast("long")).alias("body_chars"))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

_DISTINCT_RESPONSES = "(SELECT DISTINCT ON (response_id) * FROM responses)"

RESPONSE_SCAN_SQL = f"""
SELECT response_id, user_id, feed, pulled_at, landed_at, request_date, http_status,
       CASE WHEN body IS NOT NULL THEN json_valid(body) END AS is_json, length(body)::INT AS body_chars
FROM {_DISTINCT_RESPONSES}
"""

DEDUPE_RESPONSES_SQL = f"SELECT * FROM {_DISTINCT_RESPONSES}"

LATE_LANDINGS_SQL = f"""
WITH r AS (SELECT feed, (epoch_us(landed_at) - epoch_us(pulled_at)) / 1e6 AS delay FROM {_DISTINCT_RESPONSES})
SELECT feed, count(*) AS responses, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, count(*) FILTER (WHERE delay < 0) AS negative,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share
FROM r GROUP BY feed
"""

COHORT_ACTIVITY_SQL = """
WITH m AS (SELECT user_id, date_trunc('month', timezone('UTC', enrolled_at))::DATE AS cohort FROM members),
sz AS (SELECT cohort, count(*) AS cohort_size FROM m GROUP BY cohort),
a AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', pulled_at))::DATE AS month
      FROM responses WHERE http_status = 200)
SELECT m.cohort, a.month, sz.cohort_size, count(*) AS active, count(*) / sz.cohort_size AS share
FROM a JOIN m USING (user_id) JOIN sz USING (cohort)
GROUP BY m.cohort, a.month, sz.cohort_size
"""

VALIDATE_RESPONSES_SQL = f"""
WITH c AS (
  SELECT response_id, user_id, feed, list_filter([
    CASE WHEN feed IS NULL OR feed NOT IN ('steps', 'heart', 'sleep', 'weight') THEN 'unknown_feed' END,
    CASE WHEN feed IN ('steps', 'heart', 'sleep') AND request_date IS NULL THEN 'missing_request_date' END,
    CASE WHEN feed = 'weight' AND request_date IS NOT NULL THEN 'unexpected_request_date' END,
    CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 100 AND 599 THEN 'bad_status' END,
    CASE WHEN body IS NULL THEN 'null_body' END,
    CASE WHEN landed_at < pulled_at THEN 'landed_before_pulled' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM {_DISTINCT_RESPONSES}
)
SELECT * FROM c WHERE len(reasons) > 0
"""

APPROX_ACTIVE_USERS_EXACT_SQL = """
SELECT CAST(timezone('UTC', pulled_at) AS DATE) AS day, count(DISTINCT user_id) AS active_estimate,
       count(*) AS responses
FROM responses WHERE http_status = 200 GROUP BY ALL
"""

PARTITION_LANDINGS_SQL = f"""
SELECT feed, CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, count(*) AS responses, count(DISTINCT user_id) AS members,
       count(DISTINCT (user_id, pulled_at)) AS pulls, sum(coalesce(length(body), 0))::BIGINT AS body_chars
FROM {_DISTINCT_RESPONSES} GROUP BY ALL
"""
