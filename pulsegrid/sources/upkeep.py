"""Keeping a stored table small over many loads: old versions go, small files are merged.

A run that loads a table through `KeptTable` can tidy it afterwards. Only folders and list files that the
same object wrote are ever removed, so whatever earlier runs left stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulsegrid.schemas import TableDef
from pulsegrid.session import remove
from pulsegrid.sources.tables import COMMITS, MONTH, read_partitioned, table_versions, version_folder, write_table

FULL_FILE = 128 * 1024 * 1024  # bytes; a month below this becomes one file


class KeptTable:
    """A stored table during one run's loads; `tidy` keeps its current version and the one before the last load."""

    def __init__(self, spark: SparkSession, path: str, tdef: TableDef):
        self.spark, self.path, self.tdef = spark, path, tdef
        self._before = self._loaded = table_versions(spark, path)
        self._written: dict[str, set[str | None]] = {}  # months by version, of folders that are still there

    def load(self, rows: DataFrame | None) -> None:
        """Replace the months that `rows` has; None is a load that brought nothing."""
        self._before = self._loaded
        if rows is not None:
            self._loaded = self._write(rows)

    def current(self) -> DataFrame | None:
        return read_partitioned(self.spark, self.path, self.tdef)

    def previous(self) -> DataFrame | None:
        """The table as it was before the last load; None if there was no table."""
        return read_partitioned(self.spark, self.path, self.tdef, self._before)

    def tidy(self) -> None:
        """Merge small files, then remove what neither version needs. Doing it again changes nothing.

        Files that merging replaces stay until a tidying after the next load, as running jobs may be
        reading them.
        """
        self._merge_small_files()
        now = table_versions(self.spark, self.path)
        self._shorten_list(now)
        needed = {(month, at.version) for versions in (self._before, self._loaded, now) for month, at in versions.items()}
        for version, months in self._written.items():
            for month in [m for m in months if (m, version) not in needed]:
                remove(self.spark, version_folder(self.path, month, version))
                months.discard(month)

    def _write(self, rows: DataFrame, whole_months: bool = False) -> dict[str | None, Row]:
        version = write_table(rows, self.path, self.tdef, whole_months=whole_months)
        now = table_versions(self.spark, self.path)
        self._written[version] = {month for month, at in now.items() if at.version == version and at.filled}
        return now

    def _merge_small_files(self) -> None:
        """Rewrite each month that lies in several files, but would fit one, as one file."""
        rows = self.current()
        if rows is None or not rows.inputFiles():
            return
        files = rows.select(MONTH, "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = files.groupBy(MONTH).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
        months = [r[MONTH] for r in sizes.where((F.col("files") > 1) & (F.col("bytes") < FULL_FILE)).collect()]
        if months:
            dated = F.coalesce(F.col(MONTH).isin([m for m in months if m is not None]), F.lit(False))
            self._write(rows.where(dated | F.col(MONTH).isNull() if None in months else dated), whole_months=True)

    def _shorten_list(self, now: dict[str | None, Row]) -> None:
        """Put this run's entries that still count into one file of the list, then remove its other files."""
        if not self._written:
            return
        listed = self.spark.read.schema(COMMITS).parquet(f"{self.path}-commits").groupBy("_metadata.file_path")
        own = listed.agg(F.every(F.col("version").isin(list(self._written))).alias("own")).where("own")
        files = [r.file_path for r in own.collect()]
        if len(files) > 1:
            entries = [(month, at.version, at.filled) for month, at in now.items() if at.version in self._written]
            self.spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}-commits")
            for file in files:
                remove(self.spark, file)
