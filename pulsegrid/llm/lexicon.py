"""Frequent words with their token ids in a minimal acyclic transducer, which tasks map into memory.

Words share prefixes and suffixes. Each edge carries the number of words that sort before those it
leads to; their sum along a path is the number of the word, which finds its ids. The automaton is one
file of 64-bit integers, so all Python workers of a machine read the same pages.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import in_slices, load_tokenizer, pack, share_file
from pulsegrid.session import Staging

LONGEST = 32
WORDS = 50_000
REMEMBERED = 800_000  # about 150 MB a Python worker


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Words (1 to LONGEST bytes, none of them zero) and their ids as one array, for `Lexicon`."""
    words = sorted(entries)
    states: dict[tuple, int] = {}
    edges: list[tuple[int, int, int]] = []  # state * 256 + byte, target, words before
    counts: list[int] = []
    final: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        """The state from which the rest of words[low:high] beyond `depth` is accepted, made once."""
        ends = low < high and len(words[low]) == depth
        out, at = [], low + ends
        while at < high:
            byte, first = words[at][depth], at
            while at < high and words[at][depth] == byte:
                at += 1
            out.append((byte, state(first, at, depth + 1)))
        key = (ends, *out)
        if key not in states:
            states[key] = own = len(states)
            counts.append(high - low)
            final.append(int(ends))
            before = int(ends)
            for byte, target in out:
                edges.append((own * 256 + byte, target, before))
                before += counts[target]
        return states[key]

    root = state(0, len(words), 0)
    table = np.array(sorted(edges), dtype=np.int64).reshape(-1, 3)
    lengths = [len(entries[w]) for w in words]
    ids = [i for w in words for i in entries[w]]
    parts = [table[:, 0], table[:, 1], table[:, 2], final, np.cumsum([0, *lengths]), ids]
    return np.concatenate([[root, *map(len, parts)], *parts]).astype(np.int64)


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        self.root, sizes = int(data[0]), data[1:7]
        ends = 7 + np.cumsum(sizes)
        self.keys, self.targets, self.before, self.final, self.offsets, self.ids = (
            data[b - n : b] for n, b in zip(sizes, ends, strict=True))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1."""
        found = np.full(len(words), -1, dtype=np.int64)
        at = np.array([i for i, w in enumerate(words) if 0 < len(w) <= LONGEST and b"\0" not in w], dtype=np.int64)
        if not len(at) or not len(self.keys):
            return found
        letters = np.array([words[i] for i in at], dtype=f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
        state, number = np.full(len(at), self.root), np.zeros(len(at), dtype=np.int64)
        for depth in range(LONGEST + 1):
            over = np.ones(len(at), bool) if depth == LONGEST else letters[:, depth] == 0
            ended = over & (self.final[state] == 1)
            found[at[ended]] = number[ended]
            at, state, number, letters = at[~over], state[~over], number[~over], letters[~over]
            if not len(at):
                break
            key = state * 256 + letters[:, depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            at, edge, letters = at[there], edge[there], letters[there]
            state, number = self.targets[edge], number[there] + self.before[edge]
        return found

    def packed_ids(self, number: int) -> bytes:
        return self.ids[self.offsets[number] : self.offsets[number + 1]].astype("<u4").tobytes()


def frequent_words(docs: DataFrame, count: int = WORDS) -> list[str]:
    """At most `count` words of `docs` (text), split at white space: all those that occur more often than the others.

    The least number of times comes from a histogram, so the driver sees no word that isn't in the result.
    """
    staging = Staging(docs.sparkSession, "words")
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word"))
    words = words.where(F.octet_length("word").between(1, LONGEST) & ~F.contains("word", F.lit("\0")))
    counted = staging.write(words.groupBy("word").agg(F.count("*").alias("n")), "counted")
    until = F.sum("words").over(Window.orderBy(F.desc("n")))  # one row for each number of times
    least = counted.groupBy("n").agg(F.count("*").alias("words")).withColumn("until", until).where(F.col("until") <= count).agg(F.min("n")).first()[0]
    found = [] if least is None else [r.word for r in counted.where(F.col("n") >= least).select("word").collect()]
    staging.clear()
    return found


def share_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compile `words` with their ids and send the file to all executors; the name by which tasks find it."""
    tokenizer = load_tokenizer(share_file(spark, tokenizer_file))
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    folder = os.path.join(SparkFiles.getRootDirectory(), uuid.uuid4().hex)  # Spark removes it with the session
    os.makedirs(folder)
    path = os.path.join(folder, f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, compile_lexicon({w.encode(): e.ids for w, e in zip(words, encoded, strict=True)}))
    return share_file(spark, path)


#: By lexicon: the ids of words met before, kept by the Python worker for its later tasks.
_met: dict[str, dict[str, bytes]] = {}


def _coder(lexicon_name: str, tokenizer_name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r"))
        tokenizer = load_tokenizer(tokenizer_name)
        strings = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        met = _met.setdefault(lexicon_name, {})

        def learn(pieces: set[str]) -> list[str]:
            """Make `met` hold all `pieces`; those that should leave it after use."""
            if len(met) > REMEMBERED:
                met.clear()
            new = list(pieces.difference(met))
            numbers = lexicon.find([p.encode() for p in new]).tolist()
            met.update((p, lexicon.packed_ids(n)) for p, n in zip(new, numbers, strict=True) if n >= 0)
            unseen = [p for p, n in zip(new, numbers, strict=True) if n < 0]
            encoded = tokenizer.encode_batch_fast(unseen, add_special_tokens=False)
            met.update((p, pack(e.ids)) for p, e in zip(unseen, encoded, strict=True))
            return [p for p in unseen if len(p) > 100]  # long ones seldom come again

        for batch in batches:
            at = 0
            for part in in_slices(batch.column("text").to_pylist()):
                # The separators U+001C to U+001F are white space to Python, but symbols to the tokenizer.
                cut = [[t] if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in part]
                long = learn(set().union(*cut))
                tokens = [b"".join(map(met.__getitem__, pieces)) for pieces in cut]
                for piece in long:
                    del met[piece]
                decoded = [" ".join(map(strings.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in tokens]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                     pa.array(tokens, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "tokens", "decoded"])
                at += len(part)

    return run


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer_file: str, words: int = WORDS) -> DataFrame:
    """`docs` (doc_id, text) as doc_id, n_tokens, tokens (packed little-endian 32-bit ids) and decoded text.

    The tokenizer is a BPE tokenizer that drops white space and names no decoder, so decoding lists the
    strings of the ids. The most frequent words of all documents come from the transducer; the others
    are merged by the tokenizer. A null text is empty; ids may repeat; other columns are ignored.
    """
    lexicon = share_lexicon(spark, frequent_words(docs, words), tokenizer_file)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _coder(lexicon, share_file(spark, tokenizer_file)), "doc_id long, n_tokens long, tokens binary, decoded string")
