"""How many documents have how many tokens, and what every context limit would keep of them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import in_slices, byte_encoder, share_file
from pulsegrid.session import Staging

BLOCK = 1024


def _lengths(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = byte_encoder(name), Counter()
        for batch in batches:
            for part in in_slices(batch.column("text").to_pylist()):
                counts.update(len(x) // 4 for x in encoder.encode(part))
        yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(counts.keys(), pa.int64()),
                                          "documents": pa.array(counts.values(), pa.int64())})

    return run


def length_histogram(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`docs` (text) as (n_tokens, documents), exact; a null text has no tokens. Tasks count before the shuffle."""
    return (docs.select("text").mapInArrow(_lengths(share_file(spark, tokenizer_file)), "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(spark: SparkSession, histogram: DataFrame) -> DataFrame:
    """What each length in an exact `histogram` would mean as a context limit.

    Columns: n_tokens (the limit), documents of that length, longer_documents, total_tokens (of all
    documents), kept_tokens (with each document truncated to the limit) and quantile (the share of
    documents no longer than the limit). Between two listed lengths, kept_tokens grows by
    longer_documents a token, so the table answers every limit. No documents give no rows.

    Suffix sums run within blocks of lengths, and over the sums of blocks.
    """
    counted = Staging(spark, "lengths").write(
        histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.expr("n_tokens * documents")),
        "histogram")
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select("block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"))
    whole = counted.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("total_tokens")).first()
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    documents = F.col("d_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens = F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (counted.join(blocks, "block").withColumns({"longer_documents": documents, "longer_tokens": tokens})
            .select("n_tokens", "documents", "longer_documents", F.lit(whole.total_tokens).alias("total_tokens"),
                    (F.lit(whole.total_tokens) - F.col("longer_tokens") + F.col("longer_documents") * F.col("n_tokens")).alias("kept_tokens"),
                    (1 - F.col("longer_documents") / F.lit(whole.all_documents)).alias("quantile")))
