"""Bodies, dates, zones and landing orders that only careless handling gets past. All rows are made up."""

import datetime as dt

import pytest

from pulsegrid.functions import variant as V
from pulsegrid.functions.zones import resolve_zones
from pulsegrid.operators import pulls
from pulsegrid.schemas import RESPONSES_SCHEMA
from pulsegrid.streaming.monitor import stream_dedupe

AT = dt.datetime(2024, 3, 1, 8)


def response(i, body, feed="weight", landed=AT, user=1, pulled=AT):
    return (i, user, feed, pulled, landed, None if feed == "weight" else AT.date(), 200, body)


def test_a_body_is_one_complete_json_text(spark):
    cases = {'{"a":1}': True, ' [1, 2] ': True, "null": True, '"x"': True, "7": True, "": False, "{": False,
             '{"a":1} xyz': False, '{"a":1}<html>': False, "1, 2": False, '{"a":1,"a":2}': True, "1] junk": False, "[1] [2]": False, "] [": False}
    rows = spark.createDataFrame([(b,) for b in cases], "body string")
    assert {r.body: r.ok for r in V.with_json(rows).selectExpr("body", "json is not null ok").collect()} == cases


def test_the_last_of_repeated_keys_counts(spark):
    body = '{"activities-steps":[{"dateTime":"2024-03-01","value":"1","value":"2"}],"activities-steps":[{"dateTime":"2024-03-02","value":3,"value":4}]}'
    parsed = pulls.parse_feed(spark.createDataFrame([response(1, body, "steps")], RESPONSES_SCHEMA), "steps")
    assert [(str(i.date), i.steps) for r in pulls.good_responses(parsed).collect() for i in r["items"]] == [("2024-03-02", 4)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_an_absurd_date_fails_only_its_own_pull(spark):
    body = '{{"status":0,"body":{{"measuregrps":[{{"grpid":1,"date":{},"measures":[{{"type":1,"value":70,"unit":0}}]}}]}}}}'
    rows = [response(1, body.format(10**15)), response(2, body.format(1709280000), user=2)]
    parsed = pulls.parse_feed(spark.createDataFrame(rows, RESPONSES_SCHEMA), "weight")
    assert [(r.user_id, r.reason) for r in pulls.failed_pulls(parsed).collect()] == [(1, "date_out_of_range")]
    assert [r.user_id for r in pulls.good_responses(parsed).collect()] == [2]


@pytest.mark.parametrize(("entered", "zone"), [
    ("US/Eastern", "US/Eastern"), ("\tAsia/Tokyo\n", "Asia/Tokyo"), (" europe/PARIS ", "Europe/Paris"), ("utc", "UTC"),
    ("NZST", "Pacific/Auckland"), ("", "Pacific/Auckland"), (None, "Pacific/Auckland")])
def test_zone_entries(spark, entered, zone):
    row = resolve_zones(spark.createDataFrame([(entered,)], "tz string")).first()
    assert (row.zone, row.defaulted) == (zone, zone == "Pacific/Auckland")


def test_stream_keeps_late_responses_and_drops_later_copies(spark, tmp_path):
    batches = [[response(1, "a"), response(2, "b", landed=AT + dt.timedelta(days=3))],
               [response(3, "c", landed=AT - dt.timedelta(days=9)), response(1, "a")],  # late, and a copy
               [response(2, "b", landed=AT + dt.timedelta(days=3)), response(4, "d")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RESPONSES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
        got = stream_dedupe(spark, str(tmp_path / "in/*"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_batch=1)
    assert got.columns == RESPONSES_SCHEMA.names
    assert sorted(r.response_id for r in got.collect()) == [1, 2, 3, 4]
