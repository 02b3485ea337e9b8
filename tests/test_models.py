"""Model jobs: brute-force imputation, a made-up shared scale, held-out forecast accuracy."""

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import models, trends
from tests import brute
from tests.fixtures import ts, write_folder
from tests.helpers import assert_same_rows, data_dir, norm, spark_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_missing_steps_imputation_bruteforce(spark, sf):
    folder = data_dir(sf)
    best = {}
    for r in brute.load(folder, "steps_daily"):
        if r["date"] is not None:
            k = (r["user_id"], r["date"])
            best[k] = max(best.get(k, r["steps"]), r["steps"])
    by_user = defaultdict(dict)
    for (u, day), v in best.items():
        by_user[u][day] = v
    want = []
    for u, days in by_user.items():
        dow = defaultdict(list)
        for day, v in days.items():
            dow[day.isoweekday()].append(v)
        mean = sum(days.values()) / len(days)
        day = min(days)
        while day <= max(days):
            if day in days:
                want.append((u, day, days[day], False))
            else:
                vals = dow.get(day.isoweekday())
                est = sum(vals) / len(vals) if vals else mean
                want.append((u, day, int(Decimal(est).quantize(Decimal(1), ROUND_HALF_UP)), True))
            day += dt.timedelta(days=1)
    got = spark_rows(models.missing_steps_imputation(spark, folder))
    assert_same_rows(got, [tuple(norm(x) for x in r) for r in want], "missing_steps_imputation")


def test_household_split_on_made_up_shared_scale(spark, tmp_path):
    # Made-up readings: the member near 80 kg every day, a lighter person near 55 kg on some days.
    rows, t0 = [], ts("2024-03-01 07:00:00")
    for i in range(40):
        at = t0 + dt.timedelta(days=i)
        rows.append((1, at, 80.0 + (i % 5) * 0.2, i, 0, 1, t0))
        if i % 3 == 0:
            rows.append((1, at + dt.timedelta(minutes=5), 55.0 + (i % 4) * 0.1, 1000 + i, 0, 1, t0))
    folder = write_folder(str(tmp_path / "data"), weight_log=rows)
    out = models.household_reading_split(spark, folder).collect()
    assert all(r.own == (r.weight_kg > 70) for r in out)
    assert len(out) == len(rows)
    view = models.daily_health_own_readings(spark, folder).collect()
    assert len(view) == 40 and all(r.weight_kg > 70 for r in view), "the lighter person always weighs in last"


def test_medians_of_surrounding_days_over_long_histories(spark, tmp_path):
    rng, t0 = random.Random(3), ts("1969-06-01 00:00:00")
    rows = [(1, t0 + dt.timedelta(hours=rng.randrange(24 * 500)), rng.choice([60.0, 70.0, 85.0, None]), i, 0, 1, t0) for i in range(400)]
    rows += [(1, None, 70.0, 900, 0, 1, t0), (1, None, 90.0, 901, 0, 1, t0), (2, t0, 70.0, 902, 0, 1, t0), rows[5], rows[5]]
    folder = write_folder(str(tmp_path / "data"), weight_log=rows)

    def near(a, b):
        return a[0] == b[0] and (a[1] is None) == (b[1] is None) and (a[1] is None or abs(a[1] - b[1]) <= dt.timedelta(days=15))

    want = []
    for row in rows:
        weights = [r[2] for r in rows if near(row, r) and r[2] is not None]
        if row[2] is not None and abs(row[2] - statistics.median(weights)) > 0.1 * statistics.median(weights):
            want.append((row[0], row[2], statistics.median(weights), len(weights)))
    got = trends.weight_outliers(spark, folder).select("user_id", "weight_kg", "reference_kg", "window_rows")
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_on_held_out_days(spark, sf):
    feats = models.forecast_features(spark, data_dir(sf)).where(F.col("hr_prev").isNotNull())
    days = feats.select(F.unix_date("date").alias("d"))
    split = days.approxQuantile("d", [0.8], 0.0)[0]
    train = feats.where(F.unix_date("date") < split)
    test = feats.where(F.unix_date("date") >= split)
    model = models.fit_forecaster(train)
    scored = model.transform(test)
    m = scored.agg(F.avg(F.abs(F.col("forecast_hr") - F.col("hr"))).alias("model"),
                   F.avg(F.abs(F.col("hr_prev") - F.col("hr"))).alias("naive")).first()
    assert m.model <= m.naive * 1.05, (m.model, m.naive)


def test_activity_clusters_cover_every_member_once(spark):
    folder = data_dir("sf0.01")
    out = models.activity_clusters(spark, folder).collect()
    ids = [r.user_id for r in out]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.user_id for r in models.member_profiles(spark, folder).collect()}
    assert all(0 <= r.cluster < 4 for r in out)
    again = {r.user_id: r.cluster for r in models.activity_clusters(spark, folder).collect()}
    assert again == {r.user_id: r.cluster for r in out}
