"""How the tokens of a byte-level BPE tokenizer (A) and of a piece tokenizer (B) overlap in the same text.

Both token lists are lists of ascending byte ends. The shorter one drives a galloping search in the
longer one. Ends found in both cut the text into groups, and the ranks of the others tell which tokens
overlap. A text's links, one for each overlapping pair, are written as a path with one byte a link:
1 if the A token is a new one, 2 if the B token is, and 3 if both are, which starts a group.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulsegrid.llm.tokens import byte_encoder, forget_encoders, in_slices, pack, share_file
from pulsegrid.session import Staging

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = _SPACE.replace(" ", "", 1)
#: A plain word or punctuation before a safe cut, a line break before a word, anything else up to a blank, or white space.
#: B never joins what these cuts separate, so each distinct piece is encoded once.
PIECE = re.compile(r" ?[0-9A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \n.,;:!?|&*#$%<>()]|\Z)"
                   rf"|[.,;:!?]++(?=[ \n][^{_SPACE}]|\Z)|\n(?=[^{_SPACE}])"
                   rf"|[{_SPACE}]*[^{_SPACE}]+(?:[{_GAP}][{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")
REMEMBERED = 400_000  # about 80 MB a Python worker
#: Pieces of B that such a cut could fall into.
_UNSAFE = re.compile(r"[^▁]▁|.\n|\n.|.\x01|\x01.|[0-9A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?|&*#$%<>()]", re.DOTALL)
PAIRS_AT_ONCE = 4_000_000  # 96 MB, which the Python workers of a machine share
COUNTED = 1_000_000  # pairs that a task holds before it merges their counts
ALIGNED = "row long, doc_id long, a_ids binary, b_ids binary, path binary"


class PieceEncoder:
    """Encodes texts, after a blank put in front, with a piece tokenizer; each distinct piece once while it is remembered."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        ordinary = [p for i, p in enumerate(pieces) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.cut = (lambda text: [text]) if any(map(_UNSAFE.search, ordinary)) else PIECE.findall
        self.known: dict[str, bytes] = {}
        self.lossy: set[str] = set()

    def _learn(self, new: list[str]) -> None:
        # The model puts a blank in front of any text itself. Before a piece that has none, U+0001 keeps that blank apart.
        own = [p[0] == " " and len(p) > 1 for p in new]
        found = self.model.encode([p[1:] if o else "\1" + p for p, o in zip(new, own, strict=True)], num_threads=1)
        for piece, o, ids in zip(new, own, found, strict=True):
            ids = ids if o else ids[2:]
            self.known[piece] = pack(ids)
            if b"".join(map(self.bytes.__getitem__, ids)) != piece.encode():
                self.lossy.add(piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; none if the text is empty or its tokens have other bytes."""
        cut = [self.cut(" " + text) if text else [] for text in texts]
        pieces = set().union(*cut)
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known, self.lossy = {}, set()
        new = list(pieces.difference(self.known))
        self._learn(new)
        if not self.lossy.isdisjoint(pieces):
            cut = [p if self.lossy.isdisjoint(p) else [] for p in cut]
        out = [b"".join(map(self.known.__getitem__, p)) for p in cut]
        for piece in [p for p in new if len(p) > 100]:  # long pieces seldom come again
            del self.known[piece]
        return out


def _gallop(keys: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How many of the ascending `ends` are below each key, at least `low`: steps that double, then halving."""
    low, high, padded = low.copy(), np.empty(len(keys), np.int64), np.append(ends, np.iinfo(np.int64).max)
    active, step = np.arange(len(keys)), 1
    while len(active):
        probe = np.minimum(low[active] + step - 1, len(ends))
        below = padded[probe] < keys[active]
        high[active[~below]] = probe[~below]
        active = active[below]
        low[active], step = probe[below] + 1, 2 * step
    while (low < high).any():
        middle = (low + high) // 2
        below = padded[middle] < keys
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def ranks(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the ascending `ends` are below each of the ascending `keys`.

    Every 1024th key gallops from the start, every 32nd from there, and the others from those.
    """
    found, coarser = np.zeros(len(keys), np.int64), len(keys) + 1
    for stride in (1024, 32, 1):
        at = np.arange(0, len(keys), stride)
        found[at] = _gallop(keys[at], ends, found[at - at % coarser])
        coarser = stride
    return found


def overlap_path(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The path of the links between tokens with these ends; the last end is common to both."""
    if not len(a_ends):
        return np.zeros(0, np.uint8)
    a_shorter = len(a_ends) <= len(b_ends)
    short, long = (a_ends, b_ends) if a_shorter else (b_ends, a_ends)
    rank = ranks(short, long)
    common = long[rank] == short
    # The place of each short end among the distinct ends of both.
    place = np.arange(len(short)) + rank - (np.cumsum(common) - common)
    ended = np.full(len(short) + len(long) - int(common.sum()), 2 if a_shorter else 1, np.uint8)
    ended[place] = np.where(common, 3, 1 if a_shorter else 2)
    return np.append(np.uint8(3), ended[:-1])


def _aligner(byte_file: str, piece_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, row = byte_encoder(byte_file, special=False), _piece_encoder(piece_file), TaskContext.get().partitionId() << 40
        a_sizes = np.array([len(one.tokenizer.id_to_token(i) or "") for i in range(one.tokenizer.get_vocab_size())])  # a character a byte
        b_sizes = np.array([len(t) for t in two.bytes])
        for batch in batches:
            at = 0
            for part in in_slices(batch.column("text").to_pylist()):
                b = two.encode(part)
                a = one.encode([" " + text if ids else "" for text, ids in zip(part, b, strict=True)])  # never changes bytes
                # All texts of a slice are aligned at once, since each of them ends in both lists.
                a_ends, b_ends = (np.cumsum(sizes[np.frombuffer(b"".join(x), "<u4")])
                                  for x, sizes in ((a, a_sizes), (b, b_sizes)))
                path = overlap_path(a_ends, b_ends)
                first = np.cumsum([0, *(len(x) // 4 for x in a)])  # A tokens, and below the links that they start with
                bounds = np.append(np.flatnonzero(path & 1), len(path))[first].tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(part)), pa.int64()), batch.column("doc_id").slice(at, len(part)),
                     pa.array(a, pa.binary()), pa.array(b, pa.binary()),
                     pa.array([path[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())],
                    names=[c.split()[0] for c in ALIGNED.split(", ")])
                at, row = at + len(part), row + len(part)
        _release_unused()

    return run


@cache
def _piece_encoder(name: str) -> PieceEncoder:
    """The encoder of a shared model file, kept by the Python worker for its later tasks."""
    return PieceEncoder(SparkFiles.get(name))


def align_tokens(spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """`docs` (doc_id, text) as row, doc_id, a_ids, b_ids (packed little-endian 32-bit ids) and path.

    Texts are encoded after a blank in front. Null and empty texts, and those whose bytes a tokenizer
    changes, have no tokens. `row` tells rows of equal or null doc_id apart. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _aligner(share_file(spark, byte_tokenizer), share_file(spark, piece_model)), ALIGNED)


def _without_encoders() -> None:
    """Counting and scoring run in Python workers that encoded before, and need the memory themselves."""
    _piece_encoder.cache_clear()
    forget_encoders()
    _release_unused()


def _release_unused() -> None:
    """Arrow and the C library keep freed memory for later; a worker's next tasks, and the JVM beside it, can use it better."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as A id * 2**32 + B id, and where those of each row end."""
    a, b, path = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("a_ids", "<u4"), ("b_ids", "<u4"), ("path", np.uint8)))
    pairs = a[np.cumsum(path & 1) - 1].astype(np.int64) << 32 | b[np.cumsum(path >> 1) - 1] if len(path) else np.zeros(0, np.int64)
    return pairs, np.cumsum([len(p) for p in batch.column("path").to_pylist()])


def _pieces_of(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _without_encoders()
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        keys, counts = _merged(held)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["pair", "links"])

    for batch in batches:
        for part in _pieces_of(batch):
            held.append(np.unique(_links(part)[0], return_counts=True))
            if sum(len(k) for k, _ in held) > COUNTED:
                held = [_merged(held)]
                if len(held[0][0]) > COUNTED // 2:
                    yield counted()
                    held = []
    if held:
        yield counted()


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, over all rows of `align_tokens`: pair (A id * 2**32 + B id), links, best.

    `best` tells whether no other pair of the same B id has more.
    """
    counts = aligned.select("a_ids", "b_ids", "path").mapInArrow(_count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(b)))


def _scorer(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _without_encoders()
        keys, counts, best = np.load(SparkFiles.get(name), mmap_mode="r")
        for batch in batches:
            for part in _pieces_of(batch):
                pairs, ends = _links(part)
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                here = keys[at] == pairs
                sums = (np.append(0, np.cumsum(np.where(here, of[at], 0)))[np.append(0, ends)] for of in (best, counts))
                yield pa.RecordBatch.from_arrays([part.column("row"), *(pa.array(np.diff(s)) for s in sums)], names=["row", "n_best", "count_sum"])

    return run


def score_links(spark: SparkSession, aligned: DataFrame, counts: DataFrame, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """For each row with links: row, n_best (links whose pair is the best of its B id) and count_sum (links of their pairs).

    `counts` comes from `link_counts`. Tasks map it into memory in blocks of at most about `at_once` pairs, so
    its size has no limit; ordinary tokenizers need one block.
    """
    blocks, sums = -(-counts.count() // at_once), []
    for block in range(blocks):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        folder = os.path.join(SparkFiles.getRootDirectory(), uuid.uuid4().hex)  # Spark removes it with the session
        os.makedirs(folder)
        path = os.path.join(folder, f"pairs-{uuid.uuid4().hex}.npy")
        np.save(path, np.stack([table[c].to_numpy().astype(np.int64) for c in ("pair", "links", "best")]))
        sums.append(aligned.where("length(path) > 0").select("row", "a_ids", "b_ids", "path")
                    .mapInArrow(_scorer(share_file(spark, path)), "row long, n_best long, count_sum long"))
    if not sums:
        return aligned.where("false").selectExpr("row", "row n_best", "row count_sum")
    return sums[0] if blocks == 1 else reduce(DataFrame.union, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


@cache
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all ids below `size`, with room for a separator, and how many they are."""
    texts = np.arange(size).astype("S")
    digits = np.zeros((size, texts.itemsize + 1), np.uint8)
    digits[:, :-1] = texts.view(np.uint8).reshape(size, -1)
    return digits[:, : int(np.char.str_len(texts).max()) + 1], np.char.str_len(texts)


def _group_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Each row's groups as `a1,a2|b1;a3|b2,b3`, in decimal ids."""
    a, b, path = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("a_ids", "<u4"), ("b_ids", "<u4"), ("path", np.uint8)))
    if not len(path):
        return [b""] * batch.num_rows
    group = np.cumsum(path == 3) - 1
    a_group, b_group = group[(path & 1) > 0], group[(path >> 1) > 0]
    a_until, b_until = (np.cumsum(np.bincount(g)) for g in (a_group, b_group))
    # A token comes after all tokens of earlier groups, and one of B also after those of A in its own.
    a_place = np.arange(len(a)) + np.append(0, b_until)[a_group]
    b_place = np.arange(len(b)) + a_until[b_group]
    ids, ends = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a, b
    ends[a_place[a_until - 1]], ends[b_place[b_until - 1]] = ord("|"), ord(";")
    digits, lengths = _decimals(1 << int(ids.max()).bit_length())
    text, lengths = digits[ids], lengths[ids]
    text[np.arange(len(ids)), lengths] = ends
    whole = text[np.arange(text.shape[1]) <= lengths[:, None]].tobytes()
    tokens = np.cumsum([0, *(len(x) // 4 + len(y) // 4 for x, y in zip(*(batch.column(c).to_pylist() for c in ("a_ids", "b_ids")), strict=True))])
    at = np.append(0, np.cumsum(lengths + 1))[tokens].tolist()
    return [whole[i : max(i, j - 1)] for i, j in zip(at, at[1:])]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _without_encoders()
    for batch in batches:
        for part in _pieces_of(batch):
            paths = [np.frombuffer(p, np.uint8) for p in part.column("path").to_pylist()]
            sizes = [[len(x) // 4 for x in part.column(c).to_pylist()] for c in ("a_ids", "b_ids")]
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in _group_texts(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (*sizes, [int((p == 3).sum()) for p in paths], map(len, paths))),
                 pa.array(digests, pa.string())], names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])


def compare_tokenizers(spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """One row for each of `docs` (doc_id, text): the sizes of its alignment, and how usual its links are in all `docs`.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum (see `score_links`) and groups_sha256, a digest
    of the groups. Texts without tokens have zeros and an empty digest; see `align_tokens`.
    """
    staging = Staging(spark, "alignment")
    aligned = staging.write(align_tokens(spark, docs, byte_tokenizer, piece_model), "aligned")
    scores = score_links(spark, aligned, staging.write(link_counts(aligned), "pairs"))
    described = aligned.mapInArrow(
        _describe, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
    return described.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
