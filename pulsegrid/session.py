"""Scratch locations taken from the running session.

Jobs that stage tables put them under the shared folder named in
``spark.checkpoint.dir``. A private folder is created only for a single-process
(``local``) session that names none; on a cluster every executor must see the
same files, so a missing setting is an error there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only when unset and local."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsegrid-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pulsegrid/{label}-{uuid.uuid4().hex[:12]}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote in the same run."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


class Staging:
    """Tables that one run writes to cut its lineage; `clear` removes those no longer read."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self._count, self._made = spark, new_work_dir(spark, label), 0, []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as Parquet and return the written table."""
        self._count += 1
        path = f"{self.root}/{self._count:02d}-{name}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self, keep: tuple[DataFrame, ...] = ()) -> None:
        """Remove the tables written so far, but for those in `keep`."""
        kept = {f.rsplit("/", 1)[0].split("/")[-1] for df in keep for f in df.inputFiles()}
        for path in [p for p in self._made if p.rsplit("/", 1)[1] not in kept]:
            remove(self.spark, path)
            self._made.remove(path)


#: Timestamps are written as microsecond instants (not INT96), a partitioned overwrite replaces only the
#: partitions it has rows for, and partition values are read as the text they are.
WRITER_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def with_writer_settings(job: Callable) -> Callable:
    """`job` under the writer settings, after which the session has its own again.

    The job's first argument is the session, or a table of it.
    """
    @wraps(job)
    def run(first: SparkSession | DataFrame, *args, **kwargs):
        conf = (first.sparkSession if isinstance(first, DataFrame) else first).conf
        before = {name: conf.get(name, None) for name in WRITER_SETTINGS}
        try:
            for name, value in WRITER_SETTINGS.items():
                conf.set(name, value)
            return job(first, *args, **kwargs)
        finally:
            for name, value in before.items():
                conf.unset(name) if value is None else conf.set(name, value)

    return run
