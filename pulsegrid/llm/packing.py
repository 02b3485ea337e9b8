"""Packing documents into training sequences of equal cost.

A piece of n tokens costs n + n * n / LINEAR_TOKENS: the linear layers, and attention within the piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm.tokens import in_slices, byte_encoder, share_file

LINEAR_TOKENS = 6 * 768  # where attention costs as much as the linear layers, for a model of width 768
BLOCK_TOKENS = 2_000_000
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "tokens binary")


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences but the last.

    Whole sequences are cut from long documents first. The rest go, longest first, to the sequence of
    the lowest cost that has room for them. One that fits nowhere is cut over the emptiest sequences.
    """
    pieces, sequence = [], 0
    rest = np.array(lengths, dtype=np.int64)
    for i in np.flatnonzero(rest >= capacity):
        for k in range(rest[i] // capacity):
            pieces.append((int(i), k * capacity, capacity, sequence, 0))
            sequence += 1
        rest[i] %= capacity
    bins = -(-int(rest.sum()) // capacity)
    if not bins:
        return pieces
    room = np.full(bins, capacity, dtype=np.int64)
    room[-1] = int(rest.sum()) - (bins - 1) * capacity
    size, cost = room.copy(), np.zeros(bins)
    for i in np.argsort(-rest, kind="stable"):
        left, start = int(rest[i]), int(lengths[i] - rest[i])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            best = int(fits.argmin())
            if fits[best] == np.inf:
                best = int(room.argmax())
            taken = min(left, int(room[best]))
            pieces.append((int(i), start, taken, sequence + best, int(size[best] - room[best])))
            room[best] -= taken
            cost[best] += taken + taken * taken / LINEAR_TOKENS
            left, start = left - taken, start + taken
    return pieces


def _packer(name: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        found = assign(np.array([len(t) // 4 for t in tokens]), capacity)
        doc, start, length, sequence, offset = (list(x) for x in zip(*found, strict=True))
        columns = [pa.array([ids[i] for i in doc], pa.int64()), *(pa.array(x, pa.int64()) for x in (
            start, length, [len(tokens[i]) // 4 for i in doc], [first + s for s in sequence], offset)),
            pa.array([tokens[i][4 * s : 4 * (s + n)] for i, s, n in zip(doc, start, length, strict=True)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")]), first + max(sequence) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = byte_encoder(name), TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            own = iter(batch.column("doc_id").to_pylist())
            for part in in_slices(batch.column("text").to_pylist()):
                for encoded in encoder.encode(part):
                    ids.append(next(own))
                    tokens.append(encoded + end)
                    held += len(encoded) // 4 + 1
                if held >= BLOCK_TOKENS:
                    out, first = packed(ids, tokens, first)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, first)[0]

    return run


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """All `docs` (doc_id, text) as pieces of sequences of at most `capacity` tokens.

    Columns: doc_id, start (its tokens before this piece), length, doc_tokens, sequence_id, offset (in
    the sequence, without gaps) and tokens (packed little-endian 32-bit ids). Each document ends with
    `end_id`; a null or empty text is that id alone. Tasks pack what they read in blocks of about two
    million tokens, so nothing is shuffled and each block has at most one sequence that isn't full.
    Rows with equal or null ids are separate documents. Other columns are ignored.
    """
    name = share_file(spark, tokenizer_file)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_packer(name, end_id, capacity), PIECES)
