"""Each job against independently written DuckDB SQL over the same tables."""

import pytest

from pulsegrid.plans import daily, feeds, operations, storage, trends
from tests.helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (daily.daily_health, daily.DAILY_HEALTH_SQL),
    (daily.daily_last_weight, daily.DAILY_LAST_WEIGHT_SQL),
    (daily.local_date, daily.LOCAL_DATE_SQL),
    (feeds.request_days, feeds.REQUEST_DAYS_SQL),
    (storage.conform_schema, storage.CONFORM_SCHEMA_SQL),
    (storage.table_roundtrip, storage.TABLE_ROUNDTRIP_SQL),
    (storage.stored_table_audit, storage.STORED_TABLE_AUDIT_SQL),
    (operations.response_scan, operations.RESPONSE_SCAN_SQL),
    (operations.dedupe_responses, operations.DEDUPE_RESPONSES_SQL),
    (operations.validate_responses, operations.VALIDATE_RESPONSES_SQL),
    (operations.partition_landings, operations.PARTITION_LANDINGS_SQL),
    (operations.late_landings, operations.LATE_LANDINGS_SQL),
    (operations.cohort_activity, operations.COHORT_ACTIVITY_SQL),
    (trends.weekly_summary, trends.WEEKLY_SUMMARY_SQL),
    (trends.monthly_summary, trends.MONTHLY_SUMMARY_SQL),
    (trends.feed_coverage, trends.FEED_COVERAGE_SQL),
    (trends.missing_day_gaps, trends.MISSING_DAY_GAPS_SQL),
    (trends.step_goal_streaks, trends.STEP_GOAL_STREAKS_SQL),
    (trends.weight_rolling_7d, trends.WEIGHT_ROLLING_7D_SQL),
    (trends.weight_trend_slope, trends.WEIGHT_TREND_SLOPE_SQL),
    (trends.weight_change_monthly, trends.WEIGHT_CHANGE_MONTHLY_SQL),
    (trends.multi_reading_days, trends.MULTI_READING_DAYS_SQL),
    (trends.resting_hr_anomalies, trends.RESTING_HR_ANOMALIES_SQL),
    (trends.weight_outliers, trends.WEIGHT_OUTLIERS_SQL),
    (trends.sleep_stage_shares, trends.SLEEP_STAGE_SHARES_SQL),
    (trends.steps_sleep_correlation, trends.STEPS_SLEEP_CORRELATION_SQL),
    (trends.top_steppers_monthly, trends.TOP_STEPPERS_MONTHLY_SQL),
    (trends.population_daily_stats, trends.POPULATION_DAILY_STATS_SQL),
    (trends.member_daily_timeline, trends.MEMBER_DAILY_TIMELINE_SQL),
    (trends.sleep_consistency_check, trends.SLEEP_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    folder = data_dir(sf)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same_rows(got, want, job.__name__)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_health_is_ordered(spark, sf):
    rows = daily.daily_health(spark, data_dir(sf)).select("date", "user_id").collect()
    keys = [(-r.date.toordinal(), r.user_id) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_active_users_within_error(spark, sf):
    folder = data_dir(sf)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(operations.approx_active_users(spark, folder))}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(duck(folder), operations.APPROX_ACTIVE_USERS_EXACT_SQL)}
    assert got.keys() == want.keys()
    for day, (est, n) in got.items():
        exact, rows = want[day]
        assert n == rows
        assert est >= 1 and abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_percentiles_rank_error(spark, sf):
    folder = data_dir(sf)
    con = duck(folder)
    for month, n, *ps in spark_rows(trends.approx_steps_percentiles(spark, folder)):
        vals = [r[0] for r in con.execute(
            "SELECT steps FROM steps_daily WHERE date IS NOT NULL AND date_trunc('month', date)::DATE = ?",
            [month]).fetchall()]
        assert n == len(vals)
        for q, v in zip((0.1, 0.5, 0.9), ps):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
