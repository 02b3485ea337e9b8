"""Rule-by-rule tests on hand-built responses and tables (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators.merge import latest_pull_rows, upsert
from pulsegrid.plans import daily, feeds, loads
from pulsegrid.session import WRITER_SETTINGS
from tests.fixtures import Responses, d, ts, write_folder

U = 7


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "data")


def by_date(rows, value):
    return {r["date"]: r[value] for r in rows}


def test_steps_items(spark, folder):
    r = Responses()
    # Made-up series mixing numeric strings, fractions, nulls and empty dates.
    r.add(U, "steps", "2024-01-10 08:00:00", {"activities-steps": [
        {"dateTime": "2024-01-01", "value": "8123"},
        {"dateTime": "2024-01-02", "value": "0"},
        {"dateTime": "2024-01-03", "value": 12.9},
        {"dateTime": "2024-01-04", "value": "12.9"},
        {"dateTime": "2024-01-05", "value": None},
        {"dateTime": "", "value": "5"},
        {"value": "5"},
        {"dateTime": "2024-01-06", "value": "3000000000"},
        {"dateTime": "2024-01-07", "value": " -12 "},
        {"dateTime": "2024-01-08", "value": True},
    ]}, request_date="2024-01-10")
    r.add(U + 1, "steps", "2024-01-10 08:00:00", {}, request_date="2024-01-10")
    write_folder(folder, responses=r.rows)
    got = by_date(feeds.extract_steps(spark, folder).collect(), "steps")
    assert got == {d("2024-01-01"): 8123, d("2024-01-02"): 0, d("2024-01-03"): 12,
                   d("2024-01-06"): 3000000000, d("2024-01-07"): -12, d("2024-01-08"): 1}
    dropped = {(x.position, x.reason) for x in feeds.dropped_items(spark, folder).collect()}
    assert dropped == {(3, "uncoercible"), (4, "missing_value"), (5, "missing_date"), (6, "missing_date")}


def test_heart_items(spark, folder):
    r = Responses()
    r.add(U, "heart", "2024-01-10 08:00:00", {"activities-heart": [
        {"dateTime": "2024-01-01", "value": {"restingHeartRate": 58}},
        {"dateTime": "2024-01-02", "value": {"restingHeartRate": "61"}},
        {"dateTime": "2024-01-03", "value": {}},
        {"dateTime": "2024-01-04", "value": None},
        {"dateTime": "2024-01-05", "value": {"restingHeartRate": "n/a"}},
        {"dateTime": "2024-01-06", "value": 0},
    ]}, request_date="2024-01-10")
    write_folder(folder, responses=r.rows)
    got = by_date(feeds.extract_heart(spark, folder).collect(), "resting_hr")
    assert got == {d("2024-01-01"): 58, d("2024-01-02"): 61}


def test_sleep_summaries(spark, folder):
    r = Responses()
    cases = [
        {"summary": {"totalMinutesAsleep": 420, "totalTimeInBed": 460, "efficiency": 91,
                     "stages": {"deep": 80, "light": 240, "rem": 100, "wake": 40}}},
        {"summary": {"totalMinutesAsleep": 0, "totalTimeInBed": 0}},
        {"summary": {"totalMinutesAsleep": "n/a"}},
        {"summary": {"totalMinutesAsleep": None, "efficiency": 88.7, "stages": None}},
        {"summary": {"totalMinutesAsleep": None}},
        {"summary": {"stages": {"deep": 80}}},
        {"summary": None},
    ]
    for i, body in enumerate(cases):
        r.add(U, "sleep", "2024-01-10 08:00:00", body, request_date=f"2024-01-0{i + 1}")
    write_folder(folder, responses=r.rows)
    rows = {x["date"]: tuple(x)[3:] for x in feeds.extract_sleep(spark, folder).collect()}
    assert rows == {
        d("2024-01-01"): (420, 460, 91, 80, 240, 100, 40),
        d("2024-01-02"): (0, 0, None, None, None, None, None),
        d("2024-01-03"): (None,) * 7,
        d("2024-01-04"): (None, None, 88, None, None, None, None),
    }


def test_weight_groups(spark, folder):
    r = Responses()
    groups = [
        {"grpid": 1, "date": 1704106799, "attrib": 0, "category": 1,
         "measures": [{"type": 1, "value": 80500, "unit": -3}, {"type": 6, "value": 215, "unit": -1}]},
        {"grpid": 2, "date": 1704106800, "attrib": 0, "category": 1, "measures": [{"type": 1, "value": 81}]},
        {"grpid": 3, "date": 1704150000, "attrib": 2, "category": 2,
         "measures": [{"type": 1, "value": 50032, "unit": -3}]},
        {"grpid": 4, "date": 0, "measures": [{"type": 1, "value": 80, "unit": 0}]},
        {"grpid": 5, "date": 1704200000,
         "measures": [{"type": 1, "value": None, "unit": 0}, {"type": "1", "value": 80, "unit": 0}]},
        {"grpid": 6, "date": 1704300000},
        {"date": 1704400000, "measures": [{"type": 1, "value": 8, "unit": 1}]},
    ]
    r.add(U, "weight", "2024-01-10 08:00:00", {"status": 0, "body": {"measuregrps": groups}})
    write_folder(folder, responses=r.rows)
    got = sorted((x.measured_at.replace(tzinfo=None), x.weight_kg, x.grpid, x.attrib)
                 for x in feeds.extract_weight(spark, folder).collect())
    assert got == [
        (dt.datetime(2024, 1, 1, 10, 59, 59), 80.5, 1, 0),
        (dt.datetime(2024, 1, 1, 11, 0, 0), 81.0, 2, 0),
        (dt.datetime(2024, 1, 1, 23, 0, 0), 50.032000000000004, 3, 2),
        (dt.datetime(2024, 1, 4, 20, 26, 40), 80.0, None, None),
    ]


def test_rejected_pulls_are_void_whole(spark, folder):
    r = Responses()
    good_item = {"activities-steps": [{"dateTime": "2024-01-01", "value": "5"}]}
    # A sleep pull with one rate-limited day among good ones (made-up bodies).
    for i in range(5):
        r.add(U, "sleep", "2024-01-10 08:00:00", {"summary": {"totalMinutesAsleep": 400}},
              request_date=f"2024-01-0{i + 1}", status=429 if i == 3 else 200)
    r.add(U + 1, "sleep", "2024-01-10 08:00:00", {"summary": {"totalMinutesAsleep": 400}},
          request_date="2024-01-01")
    r.add(U, "steps", "2024-01-10 09:00:00", '{"activities-steps": [{"dateTime": "2024-01-0', request_date="2024-01-10")
    r.add(U, "steps", "2024-01-11 09:00:00", {"activities-steps": None}, request_date="2024-01-11")
    r.add(U, "steps", "2024-01-12 09:00:00", {"activities-steps": [{"dateTime": "2024-02-30", "value": 1}]},
          request_date="2024-01-12")
    r.add(U, "steps", "2024-01-13 09:00:00", good_item, request_date="2024-01-13", copies=2)
    r.add(U, "heart", "2024-01-10 09:00:00", {"activities-heart": [{"dateTime": "2024-01-01", "value": "--"}]},
          request_date="2024-01-10")
    r.add(U, "heart", "2024-01-11 09:00:00",
          {"activities-heart": [{"dateTime": "2024-01-01", "value": {"restingHeartRate": 3000000000}}]},
          request_date="2024-01-11")
    r.add(U, "weight", "2024-01-10 09:00:00", {"status": 401, "body": {}})
    r.add(U, "weight", "2024-01-11 09:00:00", {"body": {"measuregrps": []}})
    r.add(U, "weight", "2024-01-12 09:00:00", {"status": 0})
    r.add(U, "weight", "2024-01-13 09:00:00",
          {"status": 0, "body": {"measuregrps": [{"date": 1, "measures": [{"type": 1, "value": "n/a"}]}]}})
    r.add(U, "weight", "2024-01-14 09:00:00",
          {"status": 0, "body": {"measuregrps": [{"date": 1, "measures": [{"type": 1, "value": 8, "unit": None}]}]}})
    r.add(U, "weight", "2024-01-15 09:00:00", {"status": 0, "body": {"measuregrps": [{"date": 1, "measures": None}]}})
    r.add(U, "weight", "2024-01-16 09:00:00", {"status": 0, "body": {"measuregrps": []}}, status=302)
    write_folder(folder, responses=r.rows)
    rej = {(x.user_id, x.feed, x.pulled_at.strftime("%m-%d %H"), x.responses, x.transport_failed, x.content_failed)
           for x in feeds.reject_failed_pulls(spark, folder).collect()}
    assert rej == {
        (U, "sleep", "01-10 08", 5, True, False),
        (U, "steps", "01-10 09", 1, False, True),
        (U, "steps", "01-11 09", 1, False, True),
        (U, "steps", "01-12 09", 1, False, True),
        (U, "heart", "01-10 09", 1, False, True),
        (U, "heart", "01-11 09", 1, False, True),
        (U, "weight", "01-10 09", 1, False, True),
        (U, "weight", "01-11 09", 1, False, True),
        (U, "weight", "01-12 09", 1, False, True),
        (U, "weight", "01-13 09", 1, False, True),
        (U, "weight", "01-14 09", 1, False, True),
        (U, "weight", "01-15 09", 1, False, True),
    }
    # The other member's sleep pull loads; the copied steps response counts once.
    assert [x.user_id for x in feeds.extract_sleep(spark, folder).collect()] == [U + 1]
    assert len(feeds.extract_steps(spark, folder).collect()) == 1


def test_upsert_semantics(spark):
    t0, t1 = ts("2024-01-20 00:00:00"), ts("2024-01-31 00:00:00")
    stored = spark.createDataFrame(
        [(U, d("2024-01-01"), 100, t0), (U, d("2024-01-02"), 200, t0), (U, d("2024-01-03"), 300, t0),
         (U, d("2024-01-04"), 400, t0), (U, d("2024-01-06"), 600, t0), (U, d("2024-01-06"), 601, t0),
         (U, None, 700, t0), (U + 1, d("2024-01-02"), 9, t0)],
        "user_id bigint, date date, steps bigint, ingested_at timestamp")
    batch = spark.createDataFrame(
        [(U, d("2024-01-02"), 250, t1), (U, d("2024-01-03"), 300, t1), (U, d("2024-01-04"), None, t1),
         (U, d("2024-01-05"), 500, t1), (U, d("2024-01-05"), 501, t1), (U, d("2024-01-06"), 602, t1)],
        "user_id bigint, date date, steps bigint, ingested_at timestamp")
    out = sorted(((r.user_id, r.date, r.steps, r.ingested_at == t1.replace(tzinfo=None))
                  for r in upsert(stored, batch, ["user_id", "date"]).collect()),
                 key=lambda x: (x[0], x[1] or dt.date.min, x[2] or 0))
    assert out == [
        (U, None, 700, False), (U, d("2024-01-01"), 100, False), (U, d("2024-01-02"), 250, True),
        (U, d("2024-01-03"), 300, True), (U, d("2024-01-04"), None, True), (U, d("2024-01-05"), 500, True),
        (U, d("2024-01-05"), 501, True), (U, d("2024-01-06"), 602, True), (U + 1, d("2024-01-02"), 9, False),
    ]


def test_load_writes_only_touched_months_and_reruns_idempotently(spark, folder, tmp_path):
    import os
    r = Responses()
    r.add(U, "steps", "2024-02-02 09:00:00", {"activities-steps": [
        {"dateTime": "2024-01-31", "value": "10"}, {"dateTime": "2024-02-01", "value": "20"}]},
        request_date="2024-02-02")
    t0 = ts("2023-12-01 00:00:00")
    write_folder(folder, responses=r.rows, steps_daily=[
        (U, d("2023-11-05"), 1, t0), (U, d("2024-01-31"), 2, t0), (U + 1, d("2024-01-15"), 3, t0)])
    result = loads.ingest(spark, folder, "steps")
    assert sorted(result.months) == ["2024-01", "2024-02"]
    assert (result.batch_rows, result.total_rows) == (2, 4)
    assert [tuple(x) for x in result.report.collect()] == [("steps", 2, 4, None)]
    assert all(spark.conf.get(name, None) is None for name in WRITER_SETTINGS), "a load leaves no settings behind"
    table_dir = result.table.inputFiles()[0].split("/month=")[0].replace("file:", "")
    assert len(os.listdir(f"{table_dir}/month=2023-11")) == 1, "the untouched month keeps its version"
    rows = sorted((x.user_id, x.date, x.steps) for x in result.table.collect())
    assert rows == [(U, d("2023-11-05"), 1), (U, d("2024-01-31"), 10), (U, d("2024-02-01"), 20),
                    (U + 1, d("2024-01-15"), 3)]
    before = sorted(tuple(x) for x in result.table.collect())
    nov_files = sorted(os.listdir(f"{table_dir}/month=2023-11"))
    again = loads.load_feed(spark, loads.responses(spark, folder), "steps", table_dir, str(tmp_path / "w2"))
    assert sorted(tuple(x) for x in again.table.collect()) == before
    assert sorted(os.listdir(f"{table_dir}/month=2023-11")) == nov_files


def test_strict_load_raises_before_writing(spark, folder, tmp_path):
    r = Responses()
    r.add(U, "steps", "2024-01-10 09:00:00", "<html>busy</html>", status=503, request_date="2024-01-10")
    write_folder(folder, responses=r.rows)
    with pytest.raises(loads.FailedPullError):
        loads.load_feed(spark, loads.responses(spark, folder), "steps", str(tmp_path / "t"), str(tmp_path / "w"),
                        on_error="fail")
    assert not (tmp_path / "t").exists()


def test_first_load_of_empty_batch_creates_typed_table(spark, folder):
    write_folder(folder)
    out = loads.first_load_steps(spark, folder)
    assert out.count() == 0
    assert out.schema.simpleString() == "struct<user_id:bigint,date:date,steps:bigint,ingested_at:timestamp>"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_local_midnight_does_not_depend_on_session_zone(spark, folder, zone):
    epochs = [1704106800, 1712401200, 1712491200, 1727524800, 1727607600]
    local = ["2024-01-02", "2024-04-07", "2024-04-08", "2024-09-29", "2024-09-30"]
    earlier = ["2024-01-01", "2024-04-06", "2024-04-07", "2024-09-28", "2024-09-29"]
    rows = []
    for e in epochs:
        for s in (e, e - 1):
            rows.append((U, dt.datetime.fromtimestamp(s, dt.timezone.utc), 80.0, s, 0, 1, ts("2024-10-01 00:00:00")))
    write_folder(folder, weight_log=rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pairs = sorted((x.local_date.isoformat(), x.utc_date.isoformat())
                       for x in daily.local_date(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(p[0] for p in pairs) == sorted(local + earlier)


def test_latest_pull_keeps_duplicates_of_newest(spark):
    rows = spark.createDataFrame(
        [(U, d("2024-01-01"), 1, ts("2024-01-02 00:00:00")), (U, d("2024-01-01"), 2, ts("2024-01-03 00:00:00")),
         (U, d("2024-01-01"), 3, ts("2024-01-03 00:00:00"))],
        "user_id bigint, date date, steps bigint, pulled_at timestamp")
    assert sorted(r.steps for r in latest_pull_rows(rows, ["user_id", "date"]).collect()) == [2, 3]


def test_conform_fails_loudly_on_drift(spark):
    from pulsegrid.schemas import SLEEP
    from pulsegrid.sources.tables import conform

    cols = ", ".join(f"{n} {t.simpleString()}" for n, t in SLEEP.columns if n != "minutes_wake")
    ok = spark.createDataFrame([(U, d("2024-01-01"), 1, 2, 3, 4, 5, 6, ts("2024-01-02 00:00:00"))], cols)
    with pytest.raises(ValueError):
        conform(ok, SLEEP)
    wide = ok.withColumn("minutes_wake", F.lit(3_000_000_000)).withColumn("extra", F.lit("x"))
    with pytest.raises(Exception):
        conform(wide, SLEEP).collect()
    fits = ok.withColumn("minutes_wake", F.lit(7).cast("bigint")).withColumn("extra", F.lit("x"))
    out = conform(fits, SLEEP)
    assert out.columns == SLEEP.names
    assert out.schema.simpleString() == SLEEP.schema.simpleString() and out.first().minutes_wake == 7
    assert conform(out, SLEEP).collect() == out.collect()


def test_load_can_stamp_with_the_load_time(spark, folder, tmp_path):
    r = Responses()
    r.add(U, "steps", "2024-02-02 09:00:00", {"activities-steps": [{"dateTime": "2024-02-01", "value": "20"}]},
          request_date="2024-02-02")
    write_folder(folder, responses=r.rows)
    at = ts("2025-01-01 00:00:00")
    result = loads.load_feed(spark, loads.responses(spark, folder), "steps", str(tmp_path / "t"),
                             str(tmp_path / "w"), stamp_at=F.lit(at))
    assert [x.ingested_at.replace(tzinfo=None) for x in result.table.collect()] == [at.replace(tzinfo=None)]
