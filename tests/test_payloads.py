"""Jobs that read more of the landed bodies than the loads do, against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest

from pulsegrid.functions.variant import with_plain
from pulsegrid.plans import operations, trends
from tests import brute
from tests.fixtures import Responses, d, write_folder
from tests.helpers import assert_same_rows, data_dir, norm, spark_rows

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
LOCAL_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def values(path, value):
    yield path, KINDS.get(type(value), "number")
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from values(f"{path}.{name}", inner)
    if isinstance(value, list):
        for inner in value:
            yield from values(f"{path}[]", inner)


def expected_fields(folder):
    found = defaultdict(list)
    for r in brute.distinct_responses(folder):
        if (body := r["body"]) is not None and (body.strip() == "null" or brute.parse(body) is not None):
            for field, times in Counter(values("$", brute.parse(body))).items():
                found[r["feed"], r["http_status"], *field].append((r["pulled_at"], times))
    return [(*k, len(v), sum(n for _, n in v), min(v)[0], max(v)[0]) for k, v in found.items()]


def same_fields(spark, folder):
    want = [tuple(map(norm, row)) for row in expected_fields(folder)]
    assert_same_rows(spark_rows(operations.payload_fields(spark, folder)), want, "payload_fields")


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_payload_fields(spark, sf):
    same_fields(spark, data_dir(sf))


def test_payload_fields_of_odd_bodies(spark, tmp_path):
    r = Responses()
    for body in ('{"a": {"b": 1}, "a.b": [2, "x", [], {}]}', '{"a": 1, "a": true}', "null", "[[[[[0.5]]]]]", '"text"', "{}", "", None, "{} x",
                 '{"": null, " \u00e9 A": {"": []}}'):
        r.add(1, "steps", "2024-03-01 09:00:00", body, copies=2)
    same_fields(spark, write_folder(str(tmp_path / "some"), responses=r.rows))
    assert operations.payload_fields(spark, write_folder(str(tmp_path / "none"))).isEmpty()


def test_fields_of_many_bodies_are_counted_together():
    bodies = [{"a": {"b": 1}, "a.b": [2.5, "x", [], {}]}, {"a": 5}, None, {"a": {"b": 7}}]  # made up for the test
    found = {field: (places, times) for field, (places, times) in operations.body_fields(bodies).items()}
    assert found["$.a.b", "number"] == ({0, 3}, 2) and found["$.a.b", "array"] == ({0}, 1)
    assert found["$.a.b[]", "number"] == ({0}, 1) and found["$", "null"] == ({2}, 1) and found["$.a", "number"] == ({1}, 1)


def test_only_plain_bodies_are_read_as_typed(spark):
    # Bodies made up for the test.
    plain = ['{"n": 5, "more": [{}]}', ' {"n": null} ', "{}"]
    others = ['{"n": "5"}', '{"n": 5.5}', '{"n": "x", "n": 5}', "{'n': 5}", '{"n": 5} x', '{"n": 5', '{"n": 5}, {"n": 6}', '{"more": NaN}', "[]", "null", "", None]
    rows = with_plain(spark.createDataFrame([(b,) for b in plain + others], "body string"), "n: int").collect()
    assert {r.body: r.plain.n for r in rows if r.plain is not None} == dict(zip(plain, (5, None, None)))


def main_sleeps(body):
    logs = brute.parse(body).get("sleep")
    for log in logs if isinstance(logs, list) else []:
        if isinstance(log, dict) and log.get("isMainSleep") is True:
            date, start = brute.iso_date(log.get("dateOfSleep")), log.get("startTime")
            duration, _ = brute.lenient(log.get("duration"), brute.I32)
            if date and duration is not None and isinstance(start, str) and LOCAL_TIME.fullmatch(start):
                after = dt.datetime.fromisoformat(start) - dt.datetime.combine(date, dt.time())
                yield date, duration, after / dt.timedelta(milliseconds=1)


def expected_regularity(folder):
    best, months = {}, defaultdict(list)
    for (user, at), pull in brute.good_pulls(folder, "sleep").items():
        for r in pull["responses"]:
            for date, duration, start in main_sleeps(r["body"]):
                best[user, date] = max(best.get((user, date), (at, duration, -start)), (at, duration, -start))
    for (user, date), (_, duration, before) in best.items():
        months[user, date.replace(day=1)].append((date.weekday() >= 5, (duration / 2 - before) / 60_000))
    for key, nights in months.items():
        ends, days = ([m for w, m in nights if w is weekend] for weekend in (True, False))
        yield (*key, len(nights), stdev(m for _, m in nights) if len(nights) > 1 else None,
               mean(ends) if ends else None, mean(days) if days else None)


def same_regularity(spark, folder):
    def rounded(rows):
        return [tuple(round(x, 5) + 0.0 if isinstance(x, float) else norm(x) for x in row) for row in rows]

    got = rounded(trends.sleep_regularity(spark, folder).collect())
    assert_same_rows(got, rounded(expected_regularity(folder)), "sleep_regularity")
    return got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sleep_regularity(spark, sf):
    assert same_regularity(spark, data_dir(sf))


def test_sleep_regularity_takes_the_longest_main_sleep_of_the_newest_pull(spark, tmp_path):
    def log(start, duration, date="2024-03-10", main=True):
        return {"isMainSleep": main, "dateOfSleep": date, "startTime": start, "duration": duration}

    r = Responses()
    r.add(1, "sleep", "2024-03-10 09:00:00", {"sleep": [log("2024-03-09T20:00:00.000", 36_000_000)]}, request_date="2024-03-10")
    r.add(1, "sleep", "2024-03-11 09:00:00", {"sleep": [  # 02:30 doesn't exist that day in some zones
        log("2024-03-10T02:30:00.000", "7200000"), log("2024-03-10T01:30:00.000", 7_200_000), log("2024-03-10T05:00:00.000", 60_000),
        log("2024-03-09T20:00:00.000", 36_000_000, main="true"), log("2024-03-09 20:00", 36_000_000), log(None, 1), None, 5]}, request_date="2024-03-10")
    r.add(1, "sleep", "2024-03-12 09:00:00", {"sleep": {}}, request_date="2024-03-10")
    r.add(1, "sleep", "2024-03-13 09:00:00", {"sleep": [log("2024-03-10T09:00:00.000", 36_000_000)]}, status=500)
    assert same_regularity(spark, write_folder(str(tmp_path), responses=r.rows)) == [(1, norm(d("2024-03-01")), 1, None, 150.0, None)]
