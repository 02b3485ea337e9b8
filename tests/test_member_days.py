"""Member zones, the daily view in them, weight trends and forecasts, against plain Python."""

import datetime as dt
import zoneinfo
from collections import defaultdict
from itertools import product

import pytest

from pulsegrid.plans import daily, models, trends
from tests import brute
from tests.fixtures import ts, write_folder
from tests.helpers import assert_same_rows, data_dir, norm, spark_rows

SFS = ["sf0.01", "odd"]
HOME = "Pacific/Auckland"
ZONES = {z.lower(): z for z in zoneinfo.available_timezones() if "/" in z} | {"utc": "UTC"}


def n(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def last_weights(folder, zone_of):
    """The last weigh-in's weight by (user_id, local date)."""
    days = defaultdict(list)
    for r in brute.load(folder, "weight_log"):
        day = r["measured_at"].astimezone(zoneinfo.ZoneInfo(zone_of(r["user_id"]))).date()
        days[r["user_id"], day].append((r["measured_at"], r["grpid"] is not None, r["grpid"] or 0, r["weight_kg"]))
    return {k: max(readings)[-1] for k, readings in days.items()}


@pytest.mark.parametrize("sf", SFS)
def test_resolve_member_zone(spark, sf):
    want = []
    for m in brute.load(data_dir(sf), "members"):
        zone = ZONES.get((m["tz"] or "").strip().lower())
        want.append((m["user_id"], m["tz"], zone or HOME, zone is None))
    assert_same_rows(spark_rows(daily.resolve_member_zone(spark, data_dir(sf))), n(want), "resolve_member_zone")


@pytest.mark.parametrize("sf", SFS)
def test_daily_health_member_tz(spark, sf):
    folder, feeds = data_dir(sf), []
    zones = {m["user_id"]: ZONES.get((m["tz"] or "").strip().lower(), HOME) for m in brute.load(folder, "members")}
    for name, columns in (("steps_daily", ["steps"]), ("heart_daily", ["resting_hr"]),
                          ("sleep_daily", ["minutes_asleep", "minutes_deep", "minutes_rem", "minutes_light", "efficiency"])):
        rows = defaultdict(list)
        for r in brute.load(folder, name):
            rows[r["user_id"], r["date"]].append([r[c] for c in columns])
        feeds.append((rows, [[None] * len(columns)]))
    want = [(*key, kg, *steps, *heart, *sleep) for key, kg in last_weights(folder, lambda user: zones.get(user, HOME)).items()
            for steps, heart, sleep in product(*(rows.get(key, none) for rows, none in feeds))]
    got = spark_rows(daily.daily_health_member_tz(spark, folder))
    assert_same_rows(got, n(want), "daily_health_member_tz")
    order = [(row[1], -row[0]) for row in got]
    assert order == sorted(order, reverse=True)


@pytest.mark.parametrize("sf", SFS)
def test_weight_trend_smoothed(spark, sf):
    want, trend = [], {}
    for (user, day), kg in sorted(last_weights(data_dir(sf), lambda _: HOME).items()):
        trend[user] = trend[user] + 0.1 * (kg - trend[user]) if user in trend else kg
        want.append((user, day, kg, trend[user], kg - trend[user]))

    got = sorted(map(tuple, trends.weight_trend_smoothed(spark, data_dir(sf)).collect()))
    assert [row[:3] for row in got] == [row[:3] for row in sorted(want)]
    assert [x for row in got for x in row[3:]] == pytest.approx([x for row in sorted(want) for x in row[3:]], abs=1e-9)


def test_resting_hr_forecast_follows_each_members_last_rate(spark, tmp_path):
    # Made-up rates: steady members around 50 and 70; the second has no steps and one day without a rate.
    start = dt.date(2024, 3, 1)
    heart = [(user, start + dt.timedelta(days=i), rate + i % 3, ts("2024-06-01 00:00:00"))
             for user, rate in ((1, 50), (2, 70)) for i in range(60) if (user, i) != (2, 30)]
    steps = [(1, start + dt.timedelta(days=i), 8000 + i, ts("2024-06-01 00:00:00")) for i in range(60)]
    folder = write_folder(str(tmp_path), heart_daily=heart, steps_daily=steps)
    got = {r.user_id: r for r in models.resting_hr_forecast(spark, folder).collect()}
    assert set(got) == {1, 2} and {r.forecast_date for r in got.values()} == {start + dt.timedelta(days=60)}
    assert abs(got[1].forecast_hr - 51) < 2.5 and abs(got[2].forecast_hr - 71) < 2.5
    assert got[1].hr_prev == 52 and got[2].hr_prev == 72
