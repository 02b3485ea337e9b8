"""Resolving member-entered time zones to region zone names.

Members type their zone by hand: padded, lower case, abbreviated or unknown.
A valid entry is an IANA region name of the form Area/Location (or UTC),
matched ignoring case; everything else falls back to the default zone. The
lookup table is the zone database itself: a fixed set of about 600 names,
so joining it by broadcast is bounded whatever the number of members.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.schemas import DEFAULT_ZONE


def region_zone_names() -> list[str]:
    """Region zone names of the installed zone database, plus UTC."""
    return sorted({"UTC", *(z for z in zoneinfo.available_timezones() if "/" in z)})


def zone_table(spark: SparkSession) -> DataFrame:
    """(zone_key, zone): lower-cased lookup key and canonical spelling."""
    rows = [(z.lower(), z) for z in region_zone_names()]
    return spark.createDataFrame(rows, "zone_key string, zone string")


def zone_key(tz: Column) -> Column:
    """The entry in lower case without outer white space of any kind."""
    return F.lower(F.regexp_replace(tz, r"(?U)^\s+|\s+$", ""))


def resolve_zones(members: DataFrame, tz_col: str = "tz", default: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``zone`` (canonical name, defaulted) and ``defaulted`` to a frame with a tz column."""
    spark = members.sparkSession
    zones = F.broadcast(zone_table(spark))
    joined = members.withColumn("zone_key", zone_key(F.col(tz_col))).join(zones, "zone_key", "left")
    return (
        joined.withColumn("defaulted", F.col("zone").isNull())
        .withColumn("zone", F.coalesce(F.col("zone"), F.lit(default)))
        .drop("zone_key")
    )
