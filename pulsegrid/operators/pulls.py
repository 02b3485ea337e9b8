"""Parsing landed responses per feed, and voiding failed pulls whole.

A pull is all responses sharing (user_id, feed, pulled_at): one run of one
feed load. One bad response voids the whole pull. Each response is parsed
once, on the executors, into a compact row: transport and content verdicts
plus the body's items already typed and classified. Bodies are dropped right
after parsing, so nothing larger than the extracted items is ever shuffled.

Item statuses: ``kept`` rows load; ``missing_date``, ``missing_value`` and
``uncoercible`` items are skipped; any other status fails the pull.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions import variant as V
from pulsegrid.schemas import PULL_KEY

RESPONSE_COLS = ("response_id", "user_id", "feed", "pulled_at", "landed_at", "request_date", "http_status")
SKIPPED = ("missing_date", "missing_value", "uncoercible")
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)  # seconds of the years 1 to 9999
SERIES_KEY = {"steps": "activities-steps", "heart": "activities-heart"}


def transport_failed(feed: str) -> Column:
    """Daily feeds need exactly 200; the weight feed fails on 400 and above."""
    s = F.col("http_status")
    return F.coalesce(s >= 400 if feed == "weight" else s != 200, F.lit(True))


def _first_error(pairs: list[tuple[Column, str | None]]) -> Column:
    out = None
    for cond, name in pairs:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _any_status(items: Column, statuses: tuple[str, ...]) -> Column:
    return F.coalesce(F.exists(items, lambda x: x["status"].isin(*statuses)), F.lit(False))


def _others(read: DataFrame) -> DataFrame:
    """`read` without the bodies that `_plain` already has the content of."""
    return read.withColumn("body", F.when(F.col("_plain").isNull(), F.col("body")))


def daily_items(series: Column, values: Column, feed: str) -> Column:
    """Classify the items of a steps or heart series: position, date, count or rate, and status.

    ``values`` has the items' values as they are, and is read only where an item of ``series`` has no typed one.
    """
    name, target = ("steps", "bigint") if feed == "steps" else ("resting_hr", "int")

    def read(x: Column, i: Column) -> Column:
        value = x["value"] if feed == "steps" else x["value"]["restingHeartRate"]
        return F.struct(i.cast("int").alias("position"), V.iso_date(x["dateTime"])[0].alias("date"),
                        F.try_variant_get(value, "$", target).alias("n"), x.alias("item"), value.alias("value"))

    def classify(r: Column, outer: Column) -> Column:
        x = r["item"]
        # null, false, 0, "" and [] stand for an empty object; other non-objects are errors.
        bad_value = F.lit(False) if feed == "steps" else x["value"].isNull() & ~V.is_falsy(outer["value"])
        status = (
            F.when(r["n"].isNotNull() & r["date"].isNotNull(), "kept")
            .when(x.isNull(), "not_object")
            .when(bad_value, "bad_value")
            .when(V.is_falsy(x["dateTime"]), "missing_date")
            .when(V.is_missing(r["value"]), "missing_value")
            .when(V.lenient_int(r["value"], target)[1], "out_of_range")
            .when(r["n"].isNull(), "uncoercible")
            .otherwise("invalid_date")
        )
        return F.struct(r["position"].alias("position"), r["date"].alias("date"), r["n"].alias(name), status.alias("status"))

    return F.zip_with(F.transform(series, read), values, classify)


def zone_entries(x: Column) -> Column:
    """The heart rate zones of one heart item that have a name and whole minutes: date, zone, minutes."""
    zones = F.transform(x["value"]["heartRateZones"], lambda z: F.struct(
        V.as_string(z["name"]).alias("zone"), F.try_variant_get(z["minutes"], "$", "int").alias("minutes")))
    dated = F.transform(F.array(V.iso_date(x["dateTime"])[0]), lambda date: F.when(date.isNotNull(), F.transform(
        F.filter(zones, lambda z: (z["zone"] != "") & z["minutes"].isNotNull()),
        lambda z: F.struct(date.alias("date"), z["zone"].alias("zone"), z["minutes"].alias("minutes")))))
    return dated[0]


def plain_items(series: Column, feed: str) -> Column:
    """The items of a typed steps or heart series as `daily_items` gives them; NULL if one needs a closer look."""
    name, target = ("steps", "bigint") if feed == "steps" else ("resting_hr", "int")

    def read(x: Column, i: Column) -> Column:
        day, value = x["dateTime"], x["value"] if feed == "steps" else x["value"]["restingHeartRate"]
        date, n = day.try_cast("date"), value.try_cast(target)
        # Other forms of a date or number are for the rules of `daily_items`.
        date, n = F.when(date.cast("string") == day, date), F.when(n.cast("string") == value.cast("string"), n)
        status = (F.when(x.isNull() | (value.isNotNull() & n.isNull()), None).when(day.isNull() | (day == ""), "missing_date")
                  .when(value.isNull(), "missing_value").when(date.isNotNull(), "kept"))
        return F.struct(i.cast("int").alias("position"), date.alias("date"), n.alias(name), status.alias("status"))

    # One element, so that the items are read once for both uses.
    checked = F.transform(F.array(F.transform(series, read)), lambda items: F.when(F.forall(items, lambda x: x["status"].isNotNull()), items))
    return checked[0]


_ZONES = ", heartRateZones: array<struct<name: variant, minutes: variant>>"


def parse_daily(responses: DataFrame, feed: str, zones: bool = False) -> DataFrame:
    """Steps or heart responses parsed to (columns, transport_failed, content_error, items), and zones if asked for.

    Most bodies have the expected types and are read as such. In others, one cast takes the needed fields
    out of all items; it leaves null what is not of the expected form.
    """
    if zones:
        read = responses.withColumn("_plain", F.lit(None))
    else:
        value = "string" if feed == "steps" else "struct<restingHeartRate: int>"
        typed = V.with_plain(responses, f"`{SERIES_KEY[feed]}`: array<struct<dateTime: string, value: {value}>>")
        read = typed.withColumn("_plain", plain_items(F.col("plain")[SERIES_KEY[feed]], feed))
    plain = F.col("_plain")
    path = f'$["{SERIES_KEY[feed]}"]'
    v, series, items = F.col("json"), F.col("_series"), F.col("items")
    value = "variant" if feed == "steps" else f"struct<restingHeartRate: variant{_ZONES if zones else ''}>"
    untyped = F.exists(series, lambda x: x.isNotNull() & x["value"].isNull()) if feed == "heart" else F.lit(False)
    stage1 = V.with_json(_others(read)).withColumn(
        "_series", F.try_variant_get(v, path, f"array<struct<dateTime: variant, value: {value}>>"),
    ).select(
        *RESPONSE_COLS,
        transport_failed(feed).alias("transport_failed"),
        V.is_object(v).alias("_obj"),
        (series.isNull() & V.get(v, path).isNotNull()).alias("_series_bad"),
        "_series", "_plain",
        F.coalesce(F.when(untyped, F.try_variant_get(v, path, "array<struct<value: variant>>")),
                   F.array().cast("array<struct<value: variant>>")).alias("_values"),
    ).withColumn("items", daily_items(series, F.col("_values"), feed))
    error = _first_error([
        (plain.isNotNull(), None),
        (~F.col("_obj"), "not_json_object"),
        (F.col("_series_bad"), "series_not_array"),
        (~F.coalesce(F.exists(items, lambda x: ~x["status"].isin("kept", *SKIPPED)), F.lit(False)), None),
        (_any_status(items, ("not_object",)), "item_not_object"),
        (_any_status(items, ("bad_value",)), "bad_heart_value"),
        (_any_status(items, ("out_of_range",)), "value_out_of_range"),
        (_any_status(items, ("invalid_date",)), "invalid_date"),
    ])
    found = [F.flatten(F.filter(F.transform(series, zone_entries), lambda z: z.isNotNull())).alias("zones")] if zones else []
    return stage1.select(*RESPONSE_COLS, "transport_failed", error.alias("content_error"), F.coalesce(plain, items).alias("items"), *found)


SLEEP_FIELDS = {
    "minutes_asleep": "totalMinutesAsleep",
    "minutes_in_bed": "totalTimeInBed",
    "efficiency": "efficiency",
    "minutes_deep": "stages.deep",
    "minutes_light": "stages.light",
    "minutes_rem": "stages.rem",
    "minutes_wake": "stages.wake",
}
_PLAIN_SUMMARY = ("summary: struct<totalMinutesAsleep: int, totalTimeInBed: int, efficiency: int, "
                  "stages: struct<deep: int, light: int, rem: int, wake: int>>")
_SUMMARY = ("struct<totalMinutesAsleep: variant, totalTimeInBed: variant, efficiency: variant, "
            "stages: struct<deep: variant, light: variant, rem: variant, wake: variant>>")


_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def main_sleep(x: Column) -> Column:
    """One sleep log: date, start (milliseconds after the midnight that begins the date) and duration; null unless a main sleep."""
    main = V.get(x, "$.isMainSleep")
    date, valid = V.iso_date(V.get(x, "$.dateOfSleep"))
    text = V.as_string(V.get(x, "$.startTime"))
    start = F.when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))  # a local time, which no zone may shift
    duration, _ = V.lenient_int(V.get(x, "$.duration"), "int")
    log = F.struct(date.alias("date"), F.timestamp_diff("MILLISECOND", date.cast("timestamp_ntz"), start).alias("start"),
                   duration.alias("duration"))
    is_main = (V.scalar_type(main) == "BOOLEAN") & F.try_variant_get(main, "$", "boolean")
    return F.when(is_main & valid & start.isNotNull() & duration.isNotNull(), log)


def parse_sleep(responses: DataFrame, logs: bool = False) -> DataFrame:
    """Sleep responses parsed to (columns, transport_failed, content_error, night), and main sleeps as `logs` if asked for.

    ``night`` is NULL when asleep, in-bed and efficiency are all missing or
    null before coercion; otherwise a struct of the seven measures, each NULL
    when it cannot be coerced. Most bodies have the expected types and are read as such.
    """
    if logs:
        read = responses.withColumn("_plain", F.lit(None))
    else:
        typed = {name: F.col(f"plain.summary.{field}") for name, field in SLEEP_FIELDS.items()}
        asked = F.coalesce(*[typed[name] for name in ("minutes_asleep", "minutes_in_bed", "efficiency")]).isNotNull()
        night = F.when(asked, F.struct(*[c.alias(name) for name, c in typed.items()]))
        read = V.with_plain(responses, _PLAIN_SUMMARY).withColumn("_plain", F.when(F.col("plain").isNotNull(), F.struct(night.alias("night"))))
    plain = F.col("_plain")
    v, summary = F.col("json"), F.col("_summary")
    raw = {name: F.col(f"_summary.{field}") for name, field in SLEEP_FIELDS.items()}
    present = reduce(Column.__or__, [~V.is_missing(raw[name]) for name in ("minutes_asleep", "minutes_in_bed", "efficiency")])
    uncoerced = reduce(Column.__or__, [F.col(f"_night.{name}").isNull() & ~V.is_missing(c) for name, c in raw.items()])
    overflow = F.when(uncoerced, F.exists(F.array(*raw.values()), lambda x: V.lenient_int(x, "int")[1]))
    stage1 = V.with_json(_others(read)).withColumn("_summary", F.try_variant_get(v, "$.summary", _SUMMARY)).withColumn(
        "_night", F.when(present, F.struct(*[F.try_variant_get(c, "$", "int").alias(name) for name, c in raw.items()])),
    ).select(
        *RESPONSE_COLS,
        transport_failed("sleep").alias("transport_failed"),
        V.is_object(v).alias("_obj"),
        (summary.isNull() & ~V.is_falsy(V.get(v, "$.summary"))).alias("_summary_bad"),
        (summary["stages"].isNull() & ~V.is_falsy(V.get(v, "$.summary.stages"))).alias("_stages_bad"),
        F.coalesce(F.col("_night").isNotNull() & overflow, F.lit(False)).alias("_overflow"),
        (F.col("_night") if logs else F.when(plain.isNotNull(), plain["night"]).otherwise(F.col("_night"))).alias("night"),
        plain.isNotNull().alias("_plain"),
        *([F.filter(F.transform(V.as_array(V.get(v, "$.sleep")), main_sleep), lambda x: x.isNotNull()).alias("logs")] if logs else []),
    )
    error = _first_error([
        (plain, None),
        (~F.col("_obj"), "not_json_object"),
        (F.col("_summary_bad"), "summary_not_object"),
        (F.col("_stages_bad"), "stages_not_object"),
        (F.col("_overflow"), "value_out_of_range"),
    ])
    return stage1.select(*RESPONSE_COLS, "transport_failed", error.alias("content_error"), "night", *(["logs"] if logs else []))


WEIGHT_TYPE = 1  # measure type code of body weight at the scale API


_GROUPS = ("array<struct<date: variant, measures: array<struct<type: variant, value: variant, unit: variant>>, "
           "grpid: bigint, attrib: int, category: int>>")


def _measure(m: Column, j: Column, group_epoch: Column) -> Column:
    t, val, unit_v = m["type"], m["value"], m["unit"]
    is_weight = (V.as_double(t) == WEIGHT_TYPE) & V.is_number(t)
    unit = F.try_variant_get(unit_v, "$", "int")
    unit_ok = unit_v.isNull() | (unit.isNotNull() & V.is_integer(unit_v))
    status = (
        F.when(m.isNull(), "measure_not_object")
        .when(~F.coalesce(is_weight, F.lit(False)), "other_type")
        .when(V.is_missing(val), "missing_value")
        .when(~V.is_numeric_value(val), "value_not_numeric")
        .when(~unit_ok, "invalid_unit")
        .when(group_epoch.isNull(), "invalid_group_date")
        .otherwise("kept")
    )
    return F.struct(
        j.cast("int").alias("measure_pos"),
        status.alias("status"),
        V.scale_measure(val, unit).alias("weight_kg"),
    )


def measure_groups(groups: Column, measures: Column) -> Column:
    """Classify the groups of a weight body and their measures.

    ``measures`` has the groups' measures as they are, and is read only where a group of ``groups`` has no array of them.
    """
    def classify(r: Column, untyped: Column) -> Column:
        g, epoch = r["group"], r["epoch"]
        in_range = epoch.between(*EPOCH_RANGE)
        status = (
            F.when(in_range & (epoch != 0) & g["measures"].isNotNull(), "ok")
            .when(g.isNull(), "group_not_object")
            .when(V.is_falsy(g["date"]), "undated")
            .when(epoch.isNotNull() & ~in_range, "date_out_of_range")
            .when(g["measures"].isNull() & untyped["measures"].isNotNull(), "measures_not_array")
            .otherwise("ok")
        )
        return F.struct(
            r["group_pos"].alias("group_pos"),
            status.alias("status"),
            F.timestamp_seconds(F.when(in_range, epoch)).alias("measured_at"),
            *[g[name].alias(name) for name in ("grpid", "attrib", "category")],
            F.transform(g["measures"], lambda m, j: _measure(m, j, epoch)).alias("measures"),
        )

    dated = F.transform(groups, lambda g, i: F.struct(
        i.cast("int").alias("group_pos"), F.try_variant_get(g["date"], "$", "bigint").alias("epoch"), g.alias("group")))
    return F.zip_with(dated, measures, classify)


def parse_weight(responses: DataFrame) -> DataFrame:
    """Weight responses parsed to (columns, transport_failed, content_error, groups, n_groups)."""
    v, path = F.col("json"), "$.body.measuregrps"
    status, grps = V.get(v, "$.status"), F.col("_groups")
    untyped = F.exists(grps, lambda g: g.isNotNull() & g["measures"].isNull())
    stage1 = V.with_json(responses).withColumn("_groups", F.try_variant_get(v, path, _GROUPS)).select(
        *RESPONSE_COLS,
        transport_failed("weight").alias("transport_failed"),
        V.is_object(v).alias("_obj"),
        (V.is_number(status) & (V.as_double(status) == 0)).alias("_status_ok"),
        V.is_object(V.get(v, "$.body")).alias("_body_ok"),
        (grps.isNull() & V.get(v, path).isNotNull()).alias("_grps_bad"),
        F.coalesce(F.array_size(grps), F.lit(0)).alias("n_groups"),
        "_groups",
        F.coalesce(F.when(untyped, F.try_variant_get(v, path, "array<struct<measures: variant>>")),
                   F.array().cast("array<struct<measures: variant>>")).alias("_measures"),
    ).withColumn("groups", measure_groups(grps, F.col("_measures")))
    groups = F.col("groups")
    dated = F.filter(groups, lambda g: (g["status"] == "ok") & g["measures"].isNotNull())
    measures = F.flatten(F.transform(dated, lambda g: g["measures"]))
    bad_measure = F.coalesce(
        F.exists(measures, lambda m: ~m["status"].isin("kept", "other_type", "missing_value")), F.lit(False)
    )
    error = _first_error([
        (~F.col("_obj"), "not_json_object"),
        (~F.col("_status_ok"), "bad_envelope_status"),
        (~F.col("_body_ok"), "missing_body"),
        (F.col("_grps_bad"), "measuregrps_not_array"),
        (_any_status(groups, ("group_not_object",)), "group_not_object"),
        (_any_status(groups, ("measures_not_array",)), "measures_not_array"),
        (_any_status(groups, ("date_out_of_range",)), "date_out_of_range"),
        (bad_measure, "bad_measure"),
    ])
    return stage1.select(*RESPONSE_COLS, "transport_failed", error.alias("content_error"), "groups", "n_groups")


def parse_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's responses; the feed filter is applied here and pushed to the scan."""
    r = responses.where(F.col("feed") == feed)
    if feed in SERIES_KEY:
        return parse_daily(r, feed)
    if feed == "sleep":
        return parse_sleep(r)
    if feed == "weight":
        return parse_weight(r)
    raise ValueError(f"unknown feed {feed!r}")


def _response_bad() -> Column:
    return F.col("transport_failed") | F.col("content_error").isNotNull()


def pull_verdicts(parsed: DataFrame) -> DataFrame:
    """One row per pull: distinct responses, transport and content verdicts and a reason."""
    content_bad = ~F.col("transport_failed") & F.col("content_error").isNotNull()
    return parsed.groupBy(*PULL_KEY).agg(
        F.count_distinct("response_id").alias("responses"),
        F.max("transport_failed").alias("transport_failed"),
        F.max(content_bad).alias("content_failed"),
        F.min(F.when(F.col("transport_failed"), F.col("http_status"))).alias("_bad_status"),
        F.min(F.when(content_bad, F.col("content_error"))).alias("_content_reason"),
        F.count_distinct(F.when(F.col("http_status") != 200, F.col("response_id"))).alias("http_errors"),
        F.max("landed_at").alias("landed_last"),
    ).select(
        *PULL_KEY, "responses", "transport_failed", "content_failed", "http_errors", "landed_last",
        F.coalesce(
            F.concat(F.lit("http_status_"), F.col("_bad_status").cast("string")),
            F.col("_content_reason"),
        ).alias("reason"),
    )


def failed_pulls(parsed: DataFrame) -> DataFrame:
    """Pulls that must be voided whole, with the reason (the quarantine of a load)."""
    return pull_verdicts(parsed).where(F.col("transport_failed") | F.col("content_failed"))


def without_failed(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Those of `rows` (user_id, pulled_at, ...), taken from one feed's parsed responses, whose pull has no failure.

    For jobs that need little of each response: its other content is never shuffled.
    """
    failed = parsed.where(_response_bad()).select("user_id", "pulled_at").distinct()
    return rows.join(failed, ["user_id", "pulled_at"], "left_anti")


def good_responses(parsed: DataFrame) -> DataFrame:
    """Parsed responses of pulls without any failure, one row per response_id.

    The pull verdict is a window over the pull key, and the copy removal keys
    on (pull key, response_id): copies share their pull key, so both steps run
    on one hash partitioning and the parsed rows are shuffled only once.
    """
    w = Window.partitionBy(*PULL_KEY)
    return (
        parsed.withColumn("_pull_bad", F.max(_response_bad()).over(w))
        .where(~F.col("_pull_bad"))
        .drop("_pull_bad")
        .dropDuplicates([*PULL_KEY, "response_id"])
    )
