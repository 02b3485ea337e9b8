"""Shards of near-equal size by sampled splitters, with equal texts kept together.

Keys are hashes of texts. Quantiles of a size-weighted sample of keys cut the key space into many
ranges; ranges then go to shards, largest first. A text whose copies outweigh a whole shard is the one
thing that overfills a range, so its rows are subdivided. Rows of a text with very many copies are numbered
in pieces, which stay in one shard as long as they fit.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.columns import range_of
from pulsegrid.session import Staging

SHARDS = 40
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
ROW_BYTES = 16


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantile boundaries of a sample in which a row's chance grows with its size; its length has a fixed mean."""
    wanted = ranges * SAMPLES_PER_RANGE
    sample = [r.key for r in rows.where(F.rand(7) * total < F.col("size") * wanted).select("key").collect()]
    sample.sort()
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of `docs` (doc_id, text) with size, text_crc32, shard and slot; text_key is the text's xxhash64.

    Sizes are UTF-8 bytes plus 16; a null text has none, and no checksum. Slots number a shard's rows from
    0 without gaps. Equal texts share a shard unless together they outweigh one. No documents give no rows.
    The driver sees splitters, the sizes of ranges and at most five text hashes a shard, never rows.
    """
    ranges = shards * RANGES_PER_SHARD
    staging = Staging(spark, "shards")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    rows = staging.write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32("text").alias("text_crc32"),
                                     F.xxhash64("text").alias("key"), F.monotonically_increasing_id().alias("row")), "rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share, many = total / shards, max(count // (4 * shards), 1000)
    split = [(r.key, r.size > share, max(int(r.size // (share / RANGES_PER_SHARD)), r.rows // many) + 1)
             for r in rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
             .where((F.col("size") > share) | (F.col("rows") > many)).orderBy("key").collect()]  # at most five a shard
    light = rows.where(~F.col("key").isin([key for key, _, _ in split])) if split else rows
    bounds = _splitters(light, total, ranges)
    part = range_of(F.col("key"), bounds)
    first, together = len(bounds) + 1, {}
    for key, heavy, pieces in split:
        part = F.when(F.col("key") == key, first + F.pmod(F.xxhash64("row"), F.lit(pieces))).otherwise(part)
        together |= {} if heavy else dict.fromkeys(range(first, first + pieces), first)
        first += pieces
    placed = rows.withColumn("range", part.cast("int"))
    groups: dict[int, list] = {}
    for r in placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("range").collect():
        groups.setdefault(together.get(r.range, r.range), []).append(r)
    load, filled, where = [(0, s) for s in range(shards)], [0] * shards, []
    for size, _, members in sorted((-sum(r.size for r in g), n, g) for n, g in groups.items()):
        weight, shard = heapq.heappop(load)
        heapq.heappush(load, (weight - size, shard))
        for r in members:
            where.append((r.range, shard, filled[shard]))
            filled[shard] += r.rows
    targets = F.broadcast(spark.createDataFrame(where, "range int, shard int, first_slot long"))
    slot = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id", "row")) - 1
    return (placed.withColumn("in_range", slot).join(targets, "range")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("in_range")).alias("slot"), F.col("key").alias("text_key")))
