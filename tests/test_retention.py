"""Tables that are tidied after many loads, members who are erased, and the daily view's history."""

import glob
import os
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import AnalysisException

from pulsegrid.plans import history, retention, storage
from pulsegrid.schemas import DAILY_VIEW_COLUMNS, FEEDS, STEPS, TABLES
from pulsegrid.sources.tables import read_table, write_table
from pulsegrid.sources.upkeep import KeptTable

from . import brute
from .fixtures import Responses, d, ts, write_folder
from .helpers import assert_same_rows, data_dir, norm, spark_rows

U = 7


def steps(spark, *rows):
    return spark.createDataFrame([(U, d(day) if day else None, n, ts("2024-01-01 00:00:00")) for day, n in rows], STEPS.schema)


def values(df):
    return sorted((str(r.date), r.steps) for r in df.collect())


def files(path):
    return {f for f in glob.glob(f"{path}*/**", recursive=True) if f.endswith(".parquet")}


def test_many_loads_leave_few_files_and_readers_undisturbed(spark, tmp_path):
    path = str(tmp_path / "steps")
    write_table(steps(spark, ("2023-12-01", 1)), path, STEPS)
    write_table(steps(spark, ("2023-12-01", 2)), path, STEPS)
    earlier = files(path)  # of other runs, so never removed
    table = KeptTable(spark, path, STEPS)
    for i in range(10):
        table.load(steps(spark, ("2024-01-01", i), ("2024-01-02", i), (None, i)))
    reading = table.current()  # has its list of files already
    table.tidy()
    assert values(reading) == values(table.current()) == [("2023-12-01", 2), ("2024-01-01", 9), ("2024-01-02", 9), ("None", 9)]
    assert values(table.previous()) == [("2023-12-01", 2), ("2024-01-01", 8), ("2024-01-02", 8), ("None", 8)]
    after = files(path)
    assert earlier <= after and len(after - earlier) <= 9  # three versions of two months at most, and one list
    table.tidy()
    assert files(path) == after
    table.load(None)
    table.tidy()
    assert values(table.previous()) == values(table.current()) == values(read_table(spark, path, STEPS))
    assert earlier <= files(path) and len(files(path)) < len(after)


def test_small_files_of_a_month_become_one(spark, tmp_path):
    path = str(tmp_path / "steps")
    table = KeptTable(spark, path, STEPS)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table.load(steps(spark, *((f"2024-01-{day:02d}", day) for day in range(1, 31))))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    reading = table.current()
    assert len(reading.inputFiles()) > 1
    table.tidy()
    assert len(table.current().inputFiles()) == 1
    assert values(reading) == values(table.current()) and len(values(reading)) == 30


def test_maintained_tables_hold_the_last_two_versions(spark, tmp_path):
    r = Responses()  # made-up pulls; heart has none in the last month
    for at, days in (("2024-01-31 23:59:59", ("2024-01-30", "2024-01-31")), ("2024-02-01 00:00:00", ("2024-01-31", "2024-02-01")),
                     ("2024-03-02 08:00:00", ("2024-02-01", "2024-02-02", "2024-03-01"))):
        r.add(U, "steps", at, {"activities-steps": [{"dateTime": x, "value": 5} for x in days]}, request_date=at[:10])
    r.add(U, "heart", "2024-02-03 08:00:00", {"activities-heart": [{"dateTime": "2024-02-02", "value": {"restingHeartRate": 60}}]}, request_date="2024-02-03")
    old = [(U, d("2024-01-30"), 1, ts("2024-01-01 00:00:00")), (U, None, 1, ts("2024-01-01 00:00:00"))]
    folder = write_folder(str(tmp_path), responses=r.rows, steps_daily=old)
    got = {(x.feed, str(x.month)): (x.rows, x.previous_rows) for x in retention.maintain_stored_tables(spark, folder).collect()}
    assert got == {("steps", "2024-01-01"): (2, 2), ("steps", "2024-02-01"): (2, 1), ("steps", "2024-03-01"): (1, 0), ("heart", "2024-02-01"): (1, 1)}


def test_erasing_removes_every_row_of_a_member_and_no_other(spark, tmp_path):
    folder, target = data_dir("odd"), str(tmp_path / "erased")
    last = defaultdict(lambda: ts("2000-01-01 00:00:00"))
    for r in brute.load(folder, "responses"):
        last[r["user_id"]] = max(last[r["user_id"]], r["pulled_at"])
    gone = {u for u, at in last.items() if (max(last.values()) - at).total_seconds() > 180 * 86400}
    assert gone
    assert {r[0] for r in retention.members_away(spark.read.parquet(f"{folder}/responses.parquet")).collect()} == gone
    away = spark.createDataFrame([(u,) for u in gone], "user_id long")
    tables = {name: f"{folder}/{name}.parquet" for name in retention.PERSONAL_TABLES}
    with pytest.raises(AnalysisException):  # stops at the third table
        retention.erase(spark, {**tables, "steps_daily": str(tmp_path / "missing")}, away, target)
    begun = files(target)
    want = []
    for r in retention.erase(spark, tables, away, target).collect():
        rows = brute.load(folder, r.table_name)
        kept = [tuple(norm(x) for x in row.values()) for row in rows if row["user_id"] not in gone]
        assert_same_rows(spark_rows(retention.erased_table(spark, target, r.table_name)), kept, r.table_name)
        erased = [row["user_id"] for row in rows if row["user_id"] in gone]
        want.append(tuple(r) == (r.table_name, len(set(erased)), len(erased), len(kept)))
    assert want == [True] * 6 and begun <= files(target)
    again = {name: os.path.dirname(retention.erased_table(spark, target, name).inputFiles()[0]) for name in tables}
    assert all(r.rows_erased == r.members_erased == 0 for r in retention.erase(spark, again, away, str(tmp_path / "again")).collect())


def view_periods(folder):
    """The view's history, found by loading pull after pull and looking at each touched day."""
    held, touched = {feed: defaultdict(dict) for feed in FEEDS}, defaultdict(set)
    zone = ZoneInfo("Pacific/Auckland")

    def put(feed, rows, at):
        new = defaultdict(list)
        for row in rows:
            if row[1] is not None:
                new[row[:2]].append(dict(zip(TABLES[feed].names, row)))
        for (user, key), found in new.items():
            day = key.astimezone(zone).date() if feed == "weight" else key
            held[feed][user, day][key] = found
            touched[at].add((user, day))

    def view(key):
        readings = held["weight"][key]
        if not readings:
            return Counter()
        last = max(readings[max(readings)], key=lambda r: (r["grpid"] is not None, r["grpid"] or 0, r["weight_kg"]))
        sides = [held[feed][key].get(key[1], [{}]) for feed in ("steps", "heart", "sleep")]
        rows = [{"user_id": key[0], "date": key[1], "weight_kg": last["weight_kg"], **{c: v for r in (s, h, z) for c, v in r.items() if c in DAILY_VIEW_COLUMNS}}
                for s in sides[0] for h in sides[1] for z in sides[2]]
        return Counter(tuple(norm(r.get(c)) for c in DAILY_VIEW_COLUMNS) for r in rows)

    pulls = defaultdict(list)
    for feed in FEEDS:
        put(feed, brute.stored_rows(folder, feed), None)
        for (user, at), pull in brute.good_pulls(folder, feed).items():
            pulls[at].append((feed, [brute.table_row(feed, user, at, row) for row in pull["rows"]]))
    now, out = {key: (view(key), None) for key in touched[None]}, []
    for at in sorted(pulls):
        for feed, rows in pulls[at]:
            put(feed, rows, at)
        for key in touched[at]:
            state, (before, since) = view(key), now.get(key, (Counter(), None))
            if state != before:
                out += [(*row, norm(since), norm(at)) for row in before.elements()]
                now[key] = state, at
    return out + [(*row, norm(since), None) for state, since in now.values() for row in state.elements()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_daily_health_history(spark, sf):
    folder = data_dir(sf)
    got = spark_rows(history.daily_health_history(spark, folder))
    assert any(r[-1] for r in got)
    assert_same_rows(got, view_periods(folder), "daily_health_history")
    if sf == "odd":
        assert_same_rows([r[:-2] for r in got if r[-1] is None], spark_rows(storage.refresh_daily_health(spark, folder)), "refreshed")
