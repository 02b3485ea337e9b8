"""Parquet files of token ids in document order, from which tokens or metadata are read on their own."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import in_slices, byte_encoder, share_file

#: Ids repeat, so they keep dictionary pages; the other columns only grow or vary little, so they are delta-encoded.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "file_no", "start_in_file", "n_tokens")},
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
COLUMNS = "doc_id long, file_no int, start_in_file long, n_tokens long, ids array<int>"


def _encoder(name: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, start = byte_encoder(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for part in in_slices(batch.column("text").to_pylist()):
                tokens = [t + end for t in encoder.encode(part)]
                lengths = np.array([len(t) // 4 for t in tokens])
                ends = np.cumsum(lengths)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                               pa.array(np.frombuffer(b"".join(tokens), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array([file_no] * len(part), pa.int32()),
                     pa.array(start + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), ids],
                    names=[c.split()[0] for c in COLUMNS.split(", ")])
                at, start = at + len(part), start + int(ends[-1])

    return run


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) into a new folder `path`, in ascending order of doc_id over its files.

    Each document ends with `end_id`; a null or empty text is that id alone. Null ids come first, and
    rows of equal id lie side by side. Files follow one another by their column file_no. Row groups of
    64 MB and pages of at most 2,000 rows carry minima and maxima, so a reader that asks for some ids
    of documents, or for metadata only, skips the rest.
    """
    name = share_file(spark, tokenizer_file)
    (docs.selectExpr("cast(doc_id as long) doc_id", "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoder(name, end_id), COLUMNS).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids; unused columns aren't read."""
    files = spark.read.schema(COLUMNS).parquet(path)
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    offsets = (files.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
               .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    return files.join(F.broadcast(offsets), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """The rows of `read_token_files` with a checksum (CRC-32 of little-endian 32-bit ids) in place of the ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
