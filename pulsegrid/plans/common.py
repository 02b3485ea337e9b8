"""Locating a data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import STORED_FILES, TABLES
from pulsegrid.sources.responses import read_members, read_responses
from pulsegrid.sources.tables import conform


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, path(data_dir, "responses"))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_members(spark, path(data_dir, "members"))


def stored(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A stored feed table of the data folder, conformed to its declared types."""
    return conform(spark.read.parquet(path(data_dir, STORED_FILES[feed])), TABLES[feed])
