"""Token ids of whole texts inside Spark tasks, as packed little-endian 32-bit integers."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

BATCH_CHARS = 1_000_000
LONG_RUN = 2000
#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def share_file(spark: SparkSession, path: str) -> str:
    """Send a file of the driver to all executors, present and future; the name by which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def load_tokenizer(name: str) -> Tokenizer:
    """The tokenizer in a shared file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def in_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts, null as empty, in slices of a bounded size (or of one text)."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= BATCH_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}


class ByteEncoder:
    """Encodes texts with a byte-level BPE tokenizer, several times as fast as its own library and with the same ids.

    The vocabulary must list merged tokens in the order of their merges, so that ids serve as ranks. Texts
    with very long runs of letters or of spaces go to the library, whose time doesn't grow with their square.
    """

    def __init__(self, tokenizer: Tokenizer, special: bool = True):
        """`special` tells whether strings of special tokens in a text become those tokens."""
        self.tokenizer = tokenizer
        tokenizer.encode_special_tokens = not special
        model, values = json.loads(tokenizer.to_str())["model"], byte_values()
        added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in added}
        merged = [vocabulary["".join(m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of merged tokens are not in the order of the merges")
        ranks = {bytes(values[c] for c in t): i for t, i in vocabulary.items()}
        self.fast = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {})

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._slowly(t) if has_long_run(t) else self.fast.encode_to_numpy(t, allowed_special="all").astype("<u4", copy=False).tobytes()
                for t in texts]

    def _slowly(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)


def has_long_run(text: str) -> bool:
    """Whether LONG_RUN bytes or more in a row are ASCII white space and controls, or none of them is."""
    if len(text) < LONG_RUN // 4:
        return False
    changes = np.flatnonzero(np.diff(np.frombuffer(text.encode(), np.uint8) > 32))
    return bool(np.diff(changes, prepend=-1, append=len(text.encode())).max() >= LONG_RUN)


_encoders: dict[tuple[str, bool], ByteEncoder] = {}


def byte_encoder(name: str, special: bool = True) -> ByteEncoder:
    """The encoder of a shared tokenizer file, kept by the Python worker for its later tasks."""
    if (name, special) not in _encoders:
        _encoders[name, special] = ByteEncoder(load_tokenizer(name), special)
    return _encoders[name, special]


def forget_encoders() -> None:
    """Give back the memory of the encoders that this Python worker keeps; `byte_encoder` loads them again."""
    _encoders.clear()
