"""Merging a batch into a stored table by key.

Replacement is whole-row: a batch row replaces every stored row with the same
key (an incoming NULL overwrites a stored value), stored rows with other keys
stay as they are, and duplicates inside the batch all survive. Keys compare
with ``=``, so a stored row with a NULL key is never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_pull_rows(rows: DataFrame, keys: Sequence[str], order_col: str = "pulled_at") -> DataFrame:
    """For each key, all rows of the newest pull that holds it.

    ``rank() = 1`` (not ``row_number``) keeps a key the newest pull holds
    twice. Spark plans the filter as a window group limit on both sides of
    the shuffle, so each map task forwards only its newest rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_pull_rows(rows: DataFrame, good: DataFrame, member: str = "user_id") -> DataFrame:
    """Rows of each member's newest good pull, even when that pull yields no rows.

    The newest pull per member comes from a partial (map-side combined)
    aggregate over the good pulls, then joins back on (member, pulled_at), so
    a member with a huge history never lands in a single task.
    """
    newest = good.groupBy(member).agg(F.max("pulled_at").alias("pulled_at"))
    return rows.join(newest, [member, "pulled_at"], "left_semi")


def retained_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key equals no batch key."""
    return stored.join(batch.select(*keys), list(keys), "left_anti")


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Retained stored rows plus every batch row, in the stored column order."""
    cols = stored.columns
    return retained_rows(stored, batch, keys).unionByName(batch.select(*cols))


def stamp(rows: DataFrame, columns: Sequence[str], at: Column | None = None) -> DataFrame:
    """Batch rows in table shape, stamped as ``ingested_at``.

    By default the stamp is the row's pull time, so replaying the same landed
    pulls reproduces the same table; pass ``at`` (for example
    ``current_timestamp()``) to stamp the whole batch with the load time.
    """
    return rows.withColumn("ingested_at", F.col("pulled_at") if at is None else at).select(*columns)
