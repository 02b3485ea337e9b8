"""Histories and schedules of pulls against plain Python models that go pull by pull and day by day."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from pulsegrid.plans import daily, history, schedule, storage, trends
from pulsegrid.schemas import DAILY_VIEW, FEEDS
from tests import brute
from tests.fixtures import Responses, d, ts, write_folder
from tests.helpers import assert_same_rows, data_dir, norm, spark_rows

SFS = ["sf0.01", "odd"]
DAY = dt.timedelta(days=1)


def n(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def utc_day(at):
    return at.astimezone(brute.UTC).date()


@pytest.mark.parametrize("sf", SFS)
def test_load_history(spark, sf):
    folder, want, last = data_dir(sf), [], {}
    for feed in FEEDS:
        tables = defaultdict(Counter)  # by member: rows by key
        for row in brute.stored_rows(folder, feed):
            tables[row[0]][row[1] if row[1] is not None else "no date, stored"] += 1
        for (user, at), pull in sorted(brute.good_pulls(folder, feed).items(), key=lambda p: p[0]):
            tables[user].update(Counter())
            batch = Counter(brute.row_key(feed, r) for r in pull["rows"])
            for key, rows in batch.items():
                tables[user][key] = rows
            total = sum(tables[user].values())
            want.append((user, feed, at, len(pull["rows"]), total, pull["groups"] if feed == "weight" else None))
            last[feed, user] = total
    assert_same_rows(spark_rows(history.load_history(spark, folder)), n(want), "load_history")
    loaded = Counter(r[0] for r in brute.load_table(folder, "steps")[0])
    assert all(loaded[user] == total for (feed, user), total in last.items() if feed == "steps")


@pytest.mark.parametrize("sf", SFS)
def test_backfill_pulls(spark, sf):
    folder, want = data_dir(sf), []
    for feed in ("steps", "heart", "sleep"):
        covered = defaultdict(set)
        for (user, _), pull in brute.good_pulls(folder, feed).items():
            for r in pull["responses"]:
                if r["request_date"]:
                    covered[user] |= {r["request_date"] - i * DAY for i in range(1 if feed == "sleep" else 31)}
        for user, date, *_, stamp in brute.stored_rows(folder, feed):
            covered[user] |= ({date} if date else set()) | {utc_day(stamp) - i * DAY for i in range(31)}
        for user, days in covered.items():
            day, piece = min(days), []
            while day <= max(days):
                if day not in days:
                    piece.append(day)
                if piece and (day in days or len(piece) == 31):
                    want.append((user, feed, piece[0], piece[-1], len(piece)))
                    piece = []
                day += DAY
    assert_same_rows(spark_rows(schedule.backfill_pulls(spark, folder)), n(want), "backfill_pulls")


def test_holes_are_cut_at_the_reach_of_a_pull(spark, tmp_path):
    r = Responses()
    for at, asked in (("2024-01-31 08:00:00", "2024-01-31"), ("2024-05-31 08:00:00", "2024-05-31"), ("2024-06-01 08:00:00", None)):
        r.add(5, "steps", at, {"activities-steps": []}, request_date=asked)
    r.add(5, "steps", "2024-03-15 08:00:00", "{", request_date="2024-03-15")  # failed, so it covers nothing
    got = schedule.backfill_pulls(spark, write_folder(str(tmp_path), responses=r.rows)).collect()
    assert sorted(tuple(x) for x in got) == [(5, "steps", d("2024-02-01"), d("2024-03-02"), 31), (5, "steps", d("2024-03-03"), d("2024-04-02"), 31),
                                             (5, "steps", d("2024-04-03"), d("2024-04-30"), 28)]


@pytest.mark.parametrize("sf", SFS)
def test_member_feed_latency(spark, sf):
    folder, want = data_dir(sf), []
    for feed in FEEDS:
        began, first = {}, defaultdict(dict)
        for (user, at), pull in sorted(brute.good_pulls(folder, feed).items(), key=lambda p: p[0]):
            began.setdefault(user, utc_day(at))
            for row in pull["rows"]:
                key = brute.row_key(feed, row)
                if key is not None:
                    first[user].setdefault(utc_day(key) if feed == "weight" else key, at)
        for user, days in first.items():
            delays = [(utc_day(at) - day).days for day, at in days.items() if day >= began[user]]
            want.append((user, feed, len(days), len(days) - len(delays), float(median(delays)) if delays else None, max(delays, default=None)))
    assert_same_rows(spark_rows(schedule.member_feed_latency(spark, folder)), n(want), "member_feed_latency")


def test_latency_of_backfilled_and_early_days(spark, tmp_path):
    def days(*dates):
        return {"activities-steps": [{"dateTime": x, "value": 0} for x in dates]}

    r = Responses()
    r.add(1, "steps", "2024-03-10 08:00:00", days())  # pulling starts, without rows
    r.add(1, "steps", "2024-03-12 08:00:00", days("2024-03-01", "2024-03-10", "2024-03-11", "2024-03-14"))
    r.add(1, "steps", "2024-03-13 08:00:00", days("2024-03-11", "2024-03-12"))
    r.add(2, "steps", "2024-03-10 08:00:00", days("2024-03-09"))
    got = schedule.member_feed_latency(spark, write_folder(str(tmp_path), responses=r.rows)).collect()
    assert sorted(map(tuple, got)) == [(1, "steps", 5, 1, 1.0, 2), (2, "steps", 1, 1, None, None)]  # delays 2, 1, -2 and 1


def test_plan_pulls(spark, tmp_path):
    people = [(1, "ABC123", 9, None, ts("2024-01-01 00:00:00")), (2, "ABC124", None, "UTC", ts("2024-01-01 00:00:00"))]
    folder = write_folder(str(tmp_path), members=people)
    got = [tuple(r) for r in schedule.plan_pulls(spark, folder).collect()]
    assert Counter(r[0] for r in got) == {1: 34, 2: 33}
    assert {r for r in got if r[1] != "sleep"} == {(u, f, d("2024-12-01"), d("2024-12-31")) for u in (1, 2) for f in ("steps", "heart")} | {(1, "weight", None, None)}
    assert sorted(r[2] for r in got if r[:2] == (2, "sleep")) == [d("2024-12-01") + i * DAY for i in range(31)]
    assert all(r[2] == r[3] for r in got if r[1] == "sleep")
    today = schedule.plan_pulls(spark, folder, None).selectExpr("max(end_date) = current_date()").first()[0]
    assert today


@pytest.mark.parametrize("sf", SFS)
def test_weekly_zone_minutes(spark, sf):
    folder, found = data_dir(sf), defaultdict(dict)
    for (user, at), pull in brute.good_pulls(folder, "heart").items():
        for r in pull["responses"]:
            for item in brute.parse(r["body"]).get("activities-heart", []):
                date, value = brute.iso_date(item.get("dateTime")), item.get("value")
                zones = value.get("heartRateZones") if isinstance(value, dict) else None
                for z in zones if isinstance(zones, list) and date else []:
                    minutes = brute.lenient(z.get("minutes"), brute.I32)[0] if isinstance(z, dict) else None
                    if minutes is not None and isinstance(z.get("name"), str) and z["name"]:
                        found[user, date].setdefault(at, []).append((z["name"], minutes))
    weeks = defaultdict(lambda: [0, set()])
    for (user, date), pulls in found.items():
        for name, minutes in pulls[max(pulls)]:
            week = weeks[user, date - date.weekday() * DAY, name]
            week[0] += minutes
            week[1].add(date)
    want = [(*key, minutes, len(days)) for key, (minutes, days) in weeks.items()]
    assert want
    assert_same_rows(spark_rows(trends.weekly_zone_minutes(spark, folder)), n(want), "weekly_zone_minutes")


@pytest.mark.parametrize("sf", SFS)
def test_replacing_the_changed_days_gives_the_new_view(spark, sf):
    folder = data_dir(sf)
    before, after = (spark_rows(job(spark, folder)) for job in (daily.daily_health, storage.refresh_daily_health))
    changes = spark_rows(history.daily_health_changes(spark, folder))
    days = {r[:2]: r[-1] for r in changes}
    assert_same_rows([r for r in before if r[:2] not in days] + [r[:-1] for r in changes], after, "replaced")
    old, new = defaultdict(Counter), defaultdict(Counter)
    for rows, by_day in ((before, old), (after, new)):
        for r in rows:
            by_day[r[:2]][r] += 1
    assert days == {k: "changed" if k in old else "added" for k in new if old.get(k) != new[k]}


def test_days_are_compared_as_bags(spark):
    def view(*rows):
        return spark.createDataFrame([(1, d(day), kg, steps, *[None] * 6) for day, kg, steps in rows], DAILY_VIEW.schema)

    before = view(("2024-01-01", 70.0, 5), ("2024-01-01", 70.0, 6), ("2024-01-02", 70.0, 5), ("2024-01-03", 70.0, 5), ("2024-01-04", 70.0, None))
    after = view(("2024-01-01", 70.00000000001, 6), ("2024-01-01", 70.00000000001, 5), ("2024-01-02", 70.0, 5), ("2024-01-02", 70.0, 5),
                 ("2024-01-03", 70.001, 5), ("2024-01-04", 70.0, None), ("2024-01-05", 70.0, 5))
    got = [(str(r.date), r.change) for r in history.view_changes(before, after).orderBy("date").collect()]
    assert got == [("2024-01-02", "changed"), ("2024-01-02", "changed"), ("2024-01-03", "changed"), ("2024-01-05", "added")]
