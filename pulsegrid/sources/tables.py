"""Stored feed tables: month-partitioned Parquet directories, sorted by key.

A table lives in one directory partitioned by ``month`` (``yyyy-MM`` of the
row's date, or of the UTC date of ``measured_at`` for weigh-ins; rows with a
null date go to a partition of their own). A row and its replacement always
share a month, so an upsert writes only the months its batch touches, each as
a new ``version``; every other month keeps its files.

A write takes effect when its months and version are appended, in one small
file, to the list beside the table (``<path>-commits``). Until then readers see
the earlier versions, so a write may stop at any point. Earlier versions stay
on disk, unless a run that wrote them removes them (`sources.upkeep`). A table
has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException, PySparkException

from pulsegrid.functions.time import utc_date
from pulsegrid.schemas import TableDef
from pulsegrid.session import with_writer_settings

MONTH = "month"
COMMITS = "month string, version string, filled boolean"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def month_of(tdef: TableDef) -> Column:
    """Partition value of a row: ``yyyy-MM`` of its date (UTC date for instants)."""
    c = F.col(tdef.time_col)
    d = utc_date(c) if tdef.time_col == "measured_at" else c
    return F.date_format(d, "yyyy-MM")


def empty_table(spark: SparkSession, tdef: TableDef) -> DataFrame:
    """A table with no rows and the declared columns, for a first load."""
    return spark.createDataFrame([], tdef.schema)


def _stored_schema(tdef: TableDef) -> T.StructType:
    return T.StructType(tdef.schema.fields + [T.StructField(MONTH, T.StringType())])


def table_versions(spark: SparkSession, path: str, attempts: int = 5) -> dict[str | None, Row]:
    """Each month's newest version, and whether it holds rows; empty when nothing was ever committed.

    Upkeep may replace files of the list between listing and reading them; the list is then read anew.
    """
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{path}-commits")
        newest = commits.groupBy(MONTH).agg(F.max(F.struct("version", "filled")).alias("newest"))
        return {r[MONTH]: r.newest for r in newest.collect()}
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return {}
        raise
    except PySparkException as exc:
        if attempts == 1 or "FILE_NOT_EXIST" not in str(exc):
            raise
        return table_versions(spark, path, attempts - 1)


def version_folder(path: str, month: str | None, version: str) -> str:
    return f"{path}/{MONTH}={NULL_PARTITION if month is None else month}/version={version}"


def read_partitioned(spark: SparkSession, path: str, tdef: TableDef,
                     versions: dict[str | None, Row] | None = None) -> DataFrame | None:
    """The stored table with its ``month`` column, or None when no write to the path has completed.

    ``versions``, as `table_versions` gave them at an earlier time, read the table as it was then.
    """
    committed = table_versions(spark, path) if versions is None else versions
    if not committed:
        return None
    folders = [version_folder(path, month, at.version) for month, at in committed.items() if at.filled]
    if not folders:
        return spark.createDataFrame([], _stored_schema(tdef))
    return spark.read.schema(_stored_schema(tdef)).option("basePath", path).parquet(*folders).drop("version")


def read_table(spark: SparkSession, path: str, tdef: TableDef) -> DataFrame:
    """The stored table with its declared columns; empty when the path is missing."""
    df = read_partitioned(spark, path, tdef)
    if df is None:
        return empty_table(spark, tdef)
    return df.select(*tdef.names)


def _exact_cast(c: Column, name: str, src: T.DataType, dst: T.DataType) -> Column:
    if src == dst:
        return c
    if isinstance(src, T.TimestampNTZType) and isinstance(dst, T.TimestampType):
        # A zone-less stored time is taken as UTC, never as session-local time.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))
    cast = c.cast(dst)
    back = cast.cast(src)
    lossless = c.isNull() | (back.isNotNull() & (back == c))
    return F.when(lossless, cast).otherwise(
        F.raise_error(F.concat(F.lit(f"column {name}: value "), c.cast("string"),
                               F.lit(f" is not exactly representable as {dst.simpleString()}")))
    ).cast(dst)


def conform(df: DataFrame, tdef: TableDef) -> DataFrame:
    """Bring a stored frame to the declared columns, order and types.

    Each value is cast exactly; a value the declared type cannot hold exactly
    fails the job rather than turning into NULL. Undeclared columns are
    dropped, and a declared column missing from the input fails at once.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n in tdef.names if n not in have]
    if missing:
        raise ValueError(f"table {tdef.name}: declared columns missing from storage: {missing}")
    return df.select(*[
        _exact_cast(F.col(n), n, have[n], t).alias(n) for n, t in tdef.columns
    ])


@with_writer_settings
def write_table(df: DataFrame, path: str, tdef: TableDef, months: Iterable[str | None] = (),
                whole_months: bool = False) -> str:
    """Write rows into the table, replacing the months present in ``df`` and those in ``months``.

    A month of ``months`` that has no row in ``df`` becomes empty. Rows are
    range-partitioned on (month, key) so each file covers a contiguous key
    range, and sorted by key within each file, which keeps the Parquet min/max
    statistics selective for key lookups. ``whole_months`` writes each month as
    one file instead, for small months. Returns the version it wrote.
    """
    spark = df.sparkSession
    keys = list(tdef.keys)
    committed = table_versions(spark, path)
    number = max((int(at.version.split("-")[0]) for at in committed.values()), default=0) + 1
    version = f"{number:010d}-{uuid.uuid4().hex[:12]}"
    rows = df.select(*tdef.names).withColumn(MONTH, month_of(tdef))
    ((rows.repartition(MONTH) if whole_months else rows.repartitionByRange(MONTH, *keys))
        .sortWithinPartitions(MONTH, *keys)
        .withColumn("version", F.lit(version))
        .write.mode("append").partitionBy(MONTH, "version").parquet(path))
    try:
        written = (spark.read.schema(_stored_schema(tdef)).option("basePath", path)
                   .parquet(f"{path}/{MONTH}=*/version={version}"))
        filled = {r[0] for r in written.select(MONTH).distinct().collect()}
    except AnalysisException as exc:  # no row, so no folder
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        filled = set()
    entries = [(m, version, m in filled) for m in filled | set(months)]
    if not entries and not committed:
        entries = [(None, version, False)]  # a new table without rows
    if entries:
        spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").parquet(f"{path}-commits")
    return version


def adopt_table(spark: SparkSession, flat_path: str, tdef: TableDef, path: str) -> DataFrame:
    """Bring a flat Parquet table into the partitioned layout at ``path`` and return it."""
    write_table(conform(spark.read.parquet(flat_path), tdef), path, tdef)
    return read_table(spark, path, tdef)
