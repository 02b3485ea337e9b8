"""Physical plan shape of the hot paths: no Python UDFs, pushed filters, pruned columns,
group-limited windows, anti-joins and pruned partitions."""

import pytest

from pulsegrid.operators.merge import upsert
from pulsegrid.plans import daily, feeds, loads
from pulsegrid.plans.common import responses
from pulsegrid.operators.pulls import parse_feed
from pulsegrid.schemas import STEPS
from pulsegrid.sources.tables import MONTH, read_partitioned
from tests.helpers import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [feeds.extract_steps, feeds.extract_heart, feeds.extract_sleep,
                                 feeds.extract_weight, daily.daily_health, feeds.latest_pull_per_key])
def test_no_python_udf(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_feed_filter_reaches_the_scan(spark):
    p = plan(parse_feed(responses(spark, data_dir("sf0.01")), "steps"))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,steps)]" in p


@pytest.mark.parametrize("feed, most", [("steps", 30), ("heart", 40), ("sleep", 70), ("weight", 40)])
def test_fields_of_a_body_are_read_once(spark, feed, most):
    p = plan(parse_feed(responses(spark, data_dir("sf0.01")), feed))
    assert p.count("variant_get(") <= most


def test_newest_pull_is_a_group_limited_window(spark):
    p = plan(feeds.latest_pull_per_key(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_upsert_is_an_anti_join(spark):
    stored = spark.createDataFrame([], STEPS.schema)
    p = plan(upsert(stored, stored, STEPS.keys))
    assert "LeftAnti" in p


def test_touched_months_are_pruned(spark):
    result = loads.ingest(spark, data_dir("sf0.01"), "steps")
    table_dir = result.table.inputFiles()[0].split("/month=")[0]
    df = read_partitioned(spark, table_dir, STEPS).where(f"{MONTH} in ('2024-01')")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(month" in p and "2024-01" in p
