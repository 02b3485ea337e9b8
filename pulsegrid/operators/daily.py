"""The daily health view: each member's last weigh-in of each local day with that day's feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.time import local_date
from pulsegrid.schemas import DAILY_VIEW_COLUMNS, DEFAULT_ZONE


def with_local_date(weight: DataFrame, zone: Column | str = DEFAULT_ZONE, name: str = "date") -> DataFrame:
    return weight.withColumn(name, local_date(F.col("measured_at"), zone))


def last_per_day(weight: DataFrame, zone: Column | str = DEFAULT_ZONE, keep: tuple[str, ...] = ()) -> DataFrame:
    """(user_id, date, measured_at, weight_kg, readings): the last reading of each local day.

    The latest ``measured_at`` wins; ties on the instant go to the larger
    grpid, then the larger weight. Written as a max over a struct, this is a
    hash aggregate with map-side partial aggregation, so no task ever holds a
    whole day's readings.
    """
    dated = with_local_date(weight, zone)
    last = F.max(F.struct(
        F.col("measured_at"), F.col("grpid"), F.col("weight_kg"), *[F.col(k) for k in keep]
    )).alias("_last")
    return dated.groupBy("user_id", "date").agg(last, F.count(F.lit(1)).alias("readings")).select(
        "user_id", "date", "_last.measured_at", "_last.weight_kg", *[f"_last.{k}" for k in keep], "readings"
    )


def daily_health(
    weight: DataFrame,
    steps: DataFrame,
    heart: DataFrame,
    sleep: DataFrame,
    zone: Column | str = DEFAULT_ZONE,
    ordered: bool = True,
) -> DataFrame:
    """Weight drives the view: one row per last weigh-in and matching feed rows.

    Days without a weigh-in are absent; gaps in the other feeds stay NULL;
    several stored rows for one day give one row per combination, as stored
    duplicates are not merged. All joins are on (user_id, date), so after the
    first one the weight side keeps its partitioning and only the feed sides
    are shuffled (or broadcast, when adaptive execution measures them small).
    """
    w = last_per_day(weight, zone).select("user_id", "date", "weight_kg")
    out = (
        w.join(steps.select("user_id", "date", "steps"), ["user_id", "date"], "left")
        .join(heart.select("user_id", "date", "resting_hr"), ["user_id", "date"], "left")
        .join(
            sleep.select("user_id", "date", "minutes_asleep", "minutes_deep", "minutes_rem",
                         "minutes_light", "efficiency"),
            ["user_id", "date"], "left",
        )
        .select(*DAILY_VIEW_COLUMNS)
    )
    return out.orderBy(F.col("date").desc(), F.col("user_id")) if ordered else out
