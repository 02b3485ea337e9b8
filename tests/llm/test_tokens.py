"""Token operators against the tokenizer library run on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsegrid.llm import lexicon, packing, token_counts, token_files, tokens

from .conftest import TEXTS

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def key(row):
    return str(row)


def test_lexicon_finds_exactly_its_words():
    words = {b"tap": [1], b"taps": [2, 3], b"top": [4], b"tops": [], b"stops": [5, 6, 7]}
    found = lexicon.Lexicon(lexicon.compile_lexicon(words))
    asked = [*words, b"", b"to", b"tapss", b"x", b"top\0", b"stop", b"t" * 40]
    numbers = found.find(asked).tolist()
    assert [np.frombuffer(found.packed_ids(n), "<u4").tolist() for n in numbers[:5]] == list(words.values())
    assert numbers[5:] == [-1] * 7
    ends = {w[-1:] for w in words}
    assert len(found.final) < sum(map(len, words)) and ends  # suffixes are shared
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).find([b"a"]).tolist() == [-1]


@pytest.mark.parametrize("words", [3, 50_000])
def test_lexicon_round_trip_equals_the_library(spark, docs, words):
    tokenizer = Tokenizer.from_file(WORD)
    got = lexicon.encode_and_decode(spark, docs, WORD, words).collect()
    want = [(i, whole(WORD, t)) for i, t in TEXTS]
    want = [(i, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want]
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.tokens), r.decoded) for r in got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_those_of_the_library(special):
    tokenizer, pick = Tokenizer.from_file(BYTE), random.Random(5)
    parts = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "\0", "a", "Zé", "ª", "×", "1", "²", "中", "\u0301",
             "'", "s", "'ve", ".", ",", "!", "_", "-", "™", "😀", "(", "|", "&", "<|endoftext|>", " the"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(20_000)]
    texts += [x * 300_000 for x in ("a", " ", "\n ", "é", "-", "中")] + ["b" + " " * 1999 + "c", "ab" * 999 + " " + "ab" * 1001]
    encoder = tokens.ByteEncoder(Tokenizer.from_file(BYTE), special)
    tokenizer.encode_special_tokens = not special
    assert encoder.encode(texts) == [tokens.pack(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_token_files_hold_all_documents_in_order(spark, docs, tmp_path):
    token_files.write_token_files(spark, docs, str(tmp_path / "t"), BYTE, 2)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert sorted(((r.doc_id, r.ids) for r in rows), key=key) == sorted(((i, [*whole(BYTE, t), 2]) for i, t in TEXTS), key=key)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    sums = token_files.token_checksums(token_files.read_token_files(spark, str(tmp_path / "t"))).collect()
    assert {r.start: r.ids_crc32 for r in sums} == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_length_histogram_answers_every_limit(spark, docs):
    lengths = [len(whole(BYTE, t)) for _, t in TEXTS]
    rows = token_counts.context_limits(spark, token_counts.length_histogram(spark, docs, BYTE)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert (r.documents, r.longer_documents) == (lengths.count(r.n_tokens), sum(n > r.n_tokens for n in lengths))
        assert (r.total_tokens, r.kept_tokens) == (sum(lengths), sum(min(n, r.n_tokens) for n in lengths))
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_packing_keeps_every_token_once(spark, docs):
    rows = packing.pack_documents(spark, docs.coalesce(1), BYTE, 1, 256).collect()
    want = sorted(([*whole(BYTE, t), 1] for _, t in TEXTS), key=str)
    places, texts = {}, {}
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault((str(r.doc_id), r.doc_tokens), []).append((r.start, ids))
    for pieces in places.values():
        assert [a for a, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
    full = [sum(n for _, n in p) for p in places.values()]
    assert max(full) == 256 and sum(n < 256 for n in full) <= 1
    assert sum(full) == sum(map(len, want))
    joined = [[x for _, ids in sorted(p) for x in ids] for k, p in texts.items() if k[0] != "9"]
    assert sorted(joined, key=str) == sorted(([*whole(BYTE, t), 1] for i, t in TEXTS if i != 9), key=str)


def test_packing_balances_costs():
    lengths = np.random.default_rng(3).integers(1, 900, 400)
    cost = {}
    for _, _, n, sequence, _ in packing.assign(lengths, 2048):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / packing.LINEAR_TOKENS
    whole_ones = sorted(cost.values())[1:]
    assert whole_ones[-1] < 1.15 * whole_ones[0]


def test_empty_tables(spark, empty, tmp_path):
    assert lexicon.encode_and_decode(spark, empty, WORD).isEmpty()
    assert packing.pack_documents(spark, empty, BYTE, 1).isEmpty()
    assert token_counts.context_limits(spark, token_counts.length_histogram(spark, empty, BYTE)).isEmpty()
    token_files.write_token_files(spark, empty, str(tmp_path / "none"), BYTE, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
