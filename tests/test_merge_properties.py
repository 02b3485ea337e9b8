"""Property tests of the merge against a plain Python statement of the upsert rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsegrid.operators.merge import latest_pull_rows, upsert

KEYS = ["user_id", "date"]
SCHEMA = "user_id bigint, date date, steps bigint, pulled_at timestamp"
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

users = st.integers(1, 3)
dates = st.one_of(st.none(), st.integers(0, 4).map(lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)))
steps = st.one_of(st.none(), st.integers(0, 20))
stored_rows = st.lists(st.tuples(users, dates, steps, st.just(BASE)), max_size=12)
pulled = st.integers(1, 4).map(lambda h: BASE + dt.timedelta(hours=h))
landed_rows = st.lists(st.tuples(users, dates.filter(lambda d: d is not None), steps, pulled), max_size=12)


def model(stored, landed):
    newest = {}
    for u, d, _, at in landed:
        newest[(u, d)] = max(newest.get((u, d), at), at)
    batch = [r for r in landed if newest[(r[0], r[1])] == r[3]]
    keys = {(r[0], r[1]) for r in batch}
    kept = [r for r in stored if r[1] is None or (r[0], r[1]) not in keys]
    return sorted(kept + batch, key=repr)


def rows(df):
    return sorted(((r.user_id, r.date, r.steps, r.pulled_at.replace(tzinfo=dt.timezone.utc)) for r in df.collect()),
                  key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_rows, landed=landed_rows)
def test_upsert_of_newest_pulls_matches_model(spark, stored, landed):
    s = spark.createDataFrame(stored, SCHEMA)
    b = latest_pull_rows(spark.createDataFrame(landed, SCHEMA), KEYS)
    merged = upsert(s, b, KEYS)
    assert rows(merged) == model(stored, landed)
    # Rerunning the same batch on the result changes nothing.
    assert rows(upsert(merged, b, KEYS)) == rows(merged)
    # Total is retained plus incoming.
    assert merged.count() == upsert(s, b, KEYS).join(b.select(KEYS).distinct(), KEYS, "left_anti").count() + b.count()
