"""Stored tables under interrupted writes, and streams that must end where one full load ends."""

import glob
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsegrid.plans import loads
from pulsegrid.schemas import STEPS
from pulsegrid.session import Staging
from pulsegrid.sources.landings import read_landings, store_landings
from pulsegrid.sources.responses import dedupe, without_copies
from pulsegrid.sources.tables import read_partitioned, read_table, write_table
from .fixtures import SCHEMAS, Responses, d, ts, write_folder

U = 7
T0 = ts("2023-12-01 00:00:00")


def steps(spark, *rows):
    return spark.createDataFrame([(U, d(day) if day else None, n, T0) for day, n in rows], STEPS.schema)


def held(spark, path):
    return sorted((str(r.date), r.steps) for r in read_table(spark, path, STEPS).collect())


def test_readers_see_only_completed_writes(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "steps")
    os.makedirs(f"{path}/_temporary")  # what a first write that was stopped leaves
    assert read_partitioned(spark, path, STEPS) is None
    write_table(steps(spark, ("2024-01-03", 1), ("2024-02-03", 2), (None, 3)), path, STEPS)
    before = held(spark, path)
    assert before == [("2024-01-03", 1), ("2024-02-03", 2), ("None", 3)]

    def stop(*_, **__):
        raise KeyboardInterrupt

    change = steps(spark, ("2024-01-03", 10))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(type(spark), "createDataFrame", stop)  # the last step of a write
        write_table(change, path, STEPS)
    assert held(spark, path) == before
    write_table(change, path, STEPS, ["2024-02"])
    assert held(spark, path) == [("2024-01-03", 10), ("None", 3)]
    write_table(steps(spark), path, STEPS, ["2024-01", None])
    assert held(spark, path) == [] and read_partitioned(spark, path, STEPS) is not None


def land(folder, rows):
    os.makedirs(folder)
    pq.write_table(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMAS["responses"])],
                                        schema=SCHEMAS["responses"]), f"{folder}/part.parquet")


def test_landings_are_stored_once_and_loaded_from_their_own_files(spark, tmp_path):
    r = Responses()
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        r.add(U, "steps", f"{day} 09:00:00", {"activities-steps": [{"dateTime": day, "value": 5}]}, request_date=day)
        r.add(U, "sleep", f"{day} 09:00:00", "{", status=500, request_date=day)
    r.add(U, " Steps ", "2024-03-01 09:00:00", None)  # not a feed, but kept as it is
    folder, store = write_folder(str(tmp_path / "data"), responses=[*r.rows, r.rows[0]]), str(tmp_path / "store")
    landed = spark.read.parquet(f"{folder}/responses.parquet")
    store_landings(landed.where("response_id > 1003"), store)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{store}/*/*/*.parquet")}
    for part in (landed.where("response_id < 1002"), landed.where("response_id < 1005"), landed, landed.limit(0)):
        store_landings(part, store)
    assert before.items() <= {f: os.path.getmtime(f) for f in glob.glob(f"{store}/*/*/*.parquet")}.items()
    assert sorted(map(str, read_landings(spark, store).collect())) == sorted(map(str, landed.distinct().collect()))
    steps_only = read_landings(spark, store, "steps", since=d("2024-03-02"))
    assert sorted(x.response_id for x in steps_only.collect()) == [1002, 1004]
    scan = steps_only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(of_feed" in scan and "(landed_on" in scan
    result = loads.load_feed(spark, read_landings(spark, store, "steps"), "steps", str(tmp_path / "table"), str(tmp_path / "work"))
    assert Counter(map(tuple, result.table.collect())) == Counter(map(tuple, loads.first_load_steps(spark, folder).collect()))


def test_table_files_are_sorted_by_key(spark, tmp_path):
    rows = [(user, d(f"2024-0{month}-{day:02d}"), day, T0) for month in (2, 1) for day in range(28, 0, -1) for user in (9, 3, 5)]
    write_table(spark.createDataFrame(rows, STEPS.schema).repartition(5), str(tmp_path / "steps"), STEPS)
    files = glob.glob(f"{tmp_path}/steps/month=*/*/*.parquet")
    assert {f.split("month=")[1][:7] for f in files} == {"2024-01", "2024-02"}
    for f in files:
        keys = list(zip(*pq.ParquetFile(f).read(["user_id", "date"]).to_pydict().values()))
        assert keys == sorted(keys)


def test_bodies_of_single_responses_are_not_shuffled(spark, tmp_path):
    rows = [(i, "steps", "{}") for i in (1, 2, 2, 3, None, None)]
    landed = spark.createDataFrame(rows, "response_id long, feed string, body string")
    found = without_copies(landed, Staging(spark, "test"))
    assert sorted(map(str, found.collect())) == sorted(map(str, dedupe(landed).collect()))
    single = found._jdf.queryExecution().optimizedPlan().children().head()
    assert "Aggregate" not in single.toString()
