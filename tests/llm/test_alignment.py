"""Alignment of two tokenizers against a plain walk over whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsegrid.llm import alignment, tokens
from pulsegrid.llm.tokens import byte_values

from .conftest import TEXTS

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole(text, a, b, values):
    """Ids, groups and links of a text, found token by token; None if it has none."""
    if not text:
        return None
    one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    one_bytes = [bytes(values[c] for c in a.id_to_token(i)) for i in one]
    two_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two]
    if not b"".join(one_bytes) == b"".join(two_bytes) == f" {text}".encode():
        return None
    spans = [[(e - len(t), e, i) for t, e, i in zip(x, np.cumsum([len(t) for t in x]).tolist(), ids)] for x, ids in ((one_bytes, one), (two_bytes, two))]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups, at, i, j = [], 0, 0, 0
    for cut in cuts:
        sides = [[x[2] for x in s if at < x[1] <= cut] for s in spans] if len(cuts) < 200 else None
        if sides is None:  # the same for long texts
            sides = [[], []]
            while i < len(spans[0]) and spans[0][i][1] <= cut:
                sides[0].append(spans[0][i][2])
                i += 1
            while j < len(spans[1]) and spans[1][j][1] <= cut:
                sides[1].append(spans[1][j][2])
                j += 1
        groups.append(",".join(map(str, sides[0])) + "|" + ",".join(map(str, sides[1])))
        at = cut
    links, j = [], 0
    for start, end, i in spans[0]:
        while spans[1][j][1] <= start:
            j += 1
        k = j
        while k < len(spans[1]) and spans[1][k][0] < end:
            links.append((i, spans[1][k][2]))
            k += 1
    return len(one), len(two), groups, links


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "　", "​", "\0", "\1", "a", "Zé", "ª", "×", "1", "²", "中", "́",
             "'", "s", "'ve", ".", ",", "!", "_", "-", "™", "😀", "(", "|", "<|endoftext|>", " the", "<s>", "▁", "x;\r", "hello", "world."]
    return [t for _, t in TEXTS] + ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(5000)]


@pytest.mark.parametrize("at_once", [4_000_000, 1000])
def test_alignment_equals_a_plain_walk(spark, texts, at_once, monkeypatch):
    monkeypatch.setattr(alignment.score_links, "__defaults__", (at_once,))
    a, b = Tokenizer.from_file(BYTE), SentencePieceProcessor(model_file=PIECE)
    a.encode_special_tokens = True
    want = [whole(t, a, b, byte_values()) for t in texts]
    count = Counter(link for w in want if w for link in w[3])
    best = {}
    for (_, two), n in count.items():
        best[two] = max(best.get(two, 0), n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.compare_tokenizers(spark, docs, BYTE, PIECE).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        n_a, n_b, groups, links = w or (0, 0, [], [])
        assert got[i] == (n_a, n_b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                          hashlib.sha256(";".join(groups).encode()).hexdigest() if w else ""), texts[i][:200]


def test_galloping_finds_every_rank():
    pick = np.random.default_rng(1)
    for size in (0, 1, 2, 33, 1025, 40_000):
        keys, ends = (np.unique(pick.integers(1, 100_000, n)) for n in (size, 3 * size + 1))
        assert alignment.ranks(keys, ends).tolist() == np.searchsorted(ends, keys).tolist()


def test_no_documents(spark, empty, docs):
    assert alignment.compare_tokenizers(spark, empty, BYTE, PIECE).isEmpty()
    blank = alignment.compare_tokenizers(spark, docs.where("text is null or text = ''"), BYTE, PIECE).collect()
    assert [tuple(r)[1:] for r in blank] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_counting_gives_back_the_memory_of_encoders(monkeypatch):
    monkeypatch.setitem(tokens._encoders, ("made up", True), object())
    assert not list(alignment._count(iter([])))
    assert not tokens._encoders


def test_counting_returns_memory_that_arrow_keeps(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    arrow, system = Pool(), Pool()
    monkeypatch.setattr(alignment.pa, "default_memory_pool", lambda: arrow)
    monkeypatch.setattr(alignment.pa, "system_memory_pool", lambda: system)
    assert not list(alignment._count(iter([])))
    assert arrow.released and system.released
