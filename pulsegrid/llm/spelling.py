"""Spelling variants: words that differ by one letter, found in tries over their letter counts.

Letters are dealt into sixteen groups, and a word goes down a trie by how many letters of each group
it has. One edit adds at most one letter to one group and takes at most one from another, so a search
walks the trie depth first with a surplus and a deficit of one each to spend. The words at the leaves
are compared themselves. The first levels count few, large groups; their subtrees are dealt to tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import Staging

#: Letters by group, so that groups 0, 4, 8 and 12 together are about as frequent as 1, 5, 9 and 13, and so on.
GROUPS = ("e", "a", "i", "t", "n", "o", "r", "s", "h", "lx", "dk", "uz", "cvw", "mbé", "gpq", "fyj")
COUNTED = 1_000_000  # distinct words that a task holds before it passes their counts on
SUBTREE_WORDS = 100_000
LEAF_WORDS = 8
PAIRS_AT_ONCE = 200_000
_group_of = np.arange(0x110000, dtype=np.uint32).astype(np.uint8) % len(GROUPS)
for _number, _letters in enumerate(GROUPS):
    _group_of[[ord(c) for c in _letters]] = _number


def _counter(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    runs = re.compile(rf"[a-zÀ-ÿ]{{{least},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(runs.findall((text.as_py() or "").encode().lower().decode()))  # bytes lower only A-Z
                if len(found) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
                    found.clear()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return run


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """The words (word, n) of all `docs` (text): whole runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    return (docs.select("text").mapInArrow(_counter(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def letter_counts(words: list[str], groups: int = len(GROUPS)) -> np.ndarray:
    """How many letters of each group each word has."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    where = np.repeat(np.arange(len(words)), lengths) * groups + _group_of[letters] % groups
    return np.bincount(where, minlength=len(words) * groups).reshape(-1, groups)


def _steps(groups: int) -> np.ndarray:
    """What one letter of each group adds to the number of a subtree."""
    return np.random.default_rng(groups).integers(1 << 20, 1 << 44, groups)


def _dealer(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word for its own subtree (role 0), and as a question for it (1) and for each later one within the budget (2)."""
    steps = _steps(groups)
    moves = np.array(sorted({m for a in [0, *steps] for b in [0, *steps] if (m := a - b) > 0}))
    moves, roles = np.append([0, 0], moves), np.append([0, 1], np.full(len(moves), 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                own = letter_counts(part.column("word").to_pylist(), groups) @ steps
                rows = pa.array(np.repeat(np.arange(part.num_rows), len(moves)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((own[:, None] + moves).ravel()), pa.array(np.tile(roles, part.num_rows)),
                     part.column("word").take(rows), part.column("n").take(rows)], names=["subtree", "role", "word", "n"])

    return run


class Words:
    """Words with the letters of all of them in one array."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.ends = np.cumsum(self.lengths)
        # One bit for each of 64 classes of letters: whether there is an odd number of them. An edit changes two at most.
        odd = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.uint64(1) << (self.letters % 64).astype(np.uint64)))
        self.odd = odd[self.ends] ^ odd[self.ends - self.lengths]


def _shared(a: Words, one: np.ndarray, b: Words, two: np.ndarray, backwards: bool) -> np.ndarray:
    """How many letters the words at `one` in `a` and at `two` in `b` share from their start, or their end."""
    step = -1 if backwards else 1
    x, y = (w.ends[i] - 1 if backwards else w.ends[i] - w.lengths[i] for w, i in ((a, one), (b, two)))
    most, found, active = np.minimum(a.lengths[one], b.lengths[two]), np.zeros(len(one), np.int64), np.arange(len(one))
    while len(active):
        active = active[a.letters[x[active] + step * found[active]] == b.letters[y[active] + step * found[active]]]
        found[active] += 1
        active = active[found[active] < most[active]]
    return found


def one_edit_apart(a: Words, one: np.ndarray, b: Words, two: np.ndarray) -> np.ndarray:
    """Whether the words at `one` in `a` and at `two` in `b` differ by exactly one inserted, deleted or replaced letter."""
    x, y = a.lengths[one], b.lengths[two]
    start = _shared(a, one, b, two, backwards=False)
    return ((np.abs(x - y) <= 1) & ~((start == x) & (x == y))
            & (start + _shared(a, one, b, two, backwards=True) >= np.maximum(x, y) - 1))


class Trie:
    """Words in the order of their letter counts, so that each node is a range of them."""

    def __init__(self, words: list[str], numbers: np.ndarray):
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts, self.numbers = counts[order], numbers[order]
        self.held = Words(np.array(words, dtype=object)[order])

    def near(self, asked: Words) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in `asked`, place in the trie) of words that are one edit apart."""
        counts, found = letter_counts(asked.words), [(np.zeros(0, np.int64),) * 2]
        budget = np.ones(len(asked.words), np.int64)
        stack = [(0, 0, len(self.held.words), np.arange(len(asked.words)), budget, budget)]
        while stack:
            level, low, high, who, surplus, deficit = stack.pop()
            if level == len(GROUPS) or high - low <= LEAF_WORDS:
                for part in np.array_split(who, -(-len(who) * (high - low) // PAIRS_AT_ONCE)):
                    one, two = np.nonzero(np.bitwise_count(asked.odd[part][:, None] ^ self.held.odd[low:high]) <= 2)
                    one, two = part[one], two + low
                    right = one_edit_apart(asked, one, self.held, two)
                    found.append((one[right], two[right]))
                continue
            values, starts = np.unique(self.counts[low:high, level], return_index=True)
            own = counts[who, level]
            for value, first, end in zip(values, low + starts, low + np.append(starts[1:], high - low), strict=True):
                more, less = surplus - np.maximum(value - own, 0), deficit - np.maximum(own - value, 0)
                able = np.flatnonzero((more >= 0) & (less >= 0))
                if len(able):
                    stack.append((level + 1, first, end, who[able], more[able], less[able]))
        one, two = zip(*found, strict=True)
        return np.concatenate(one), np.concatenate(two)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words in each subtree, whose own words come first; its questions are never held together."""
    subtree, words, numbers, trie = None, [], [], None
    for batch in batches:
        trees, roles = batch.column("subtree").to_numpy(), batch.column("role").to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(trees) != 0) | (np.diff(roles) != 0)) + 1).tolist(), len(trees)]
        for low, high in zip(edges, edges[1:]):
            if trees[low] != subtree:
                subtree, words, numbers, trie = trees[low], [], [], None
            some, n = batch.column("word").slice(low, high - low).to_pylist(), batch.column("n").slice(low, high - low).to_numpy()
            if roles[low] == 0:
                words += some
                numbers.append(n)
            elif words:
                trie = trie or Trie(words, np.concatenate(numbers))
                asked = Words(np.array(some, dtype=object))
                one, two = trie.near(asked)
                if roles[low] == 1:  # each pair asks twice
                    once = asked.words[one] < trie.held.words[two]
                    one, two = one[once], two[once]
                if len(one):
                    a, b = (asked.words[one], n[one]), (trie.held.words[two], trie.numbers[two])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.append(a[0], b[0]), pa.string()), pa.array(np.append(b[0], a[0]), pa.string()),
                         pa.array(np.append(b[1], a[1]))], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of `words` (word, n; no word twice) that are one edit apart, in both directions: word, near, near_n.

    As many letter groups deal the subtrees as it takes to keep each within SUBTREE_WORDS, if sixteen can.
    """
    for groups in (4, 8, len(GROUPS)):
        dealt = words.mapInArrow(_dealer(groups), "subtree long, role long, word string, n long")
        if groups == len(GROUPS) or (dealt.where("role = 0").groupBy("subtree").count().agg(F.max("count")).first()[0] or 0) <= SUBTREE_WORDS:
            break
    return dealt.repartition("subtree").sortWithinPartitions("subtree", "role").mapInArrow(_answer, "word string, near string, near_n long")


def spelling_variants(spark: SparkSession, docs: DataFrame, times: int = 10) -> DataFrame:
    """The words of `docs` (text) with the usual form of each: word, n, n_near, form, form_n, root.

    `n_near` counts the words one edit away. The most frequent of them (of equals the first in code-point
    order) is the word's form if it occurs `times` times as often at least, else form and form_n are null.
    `root` follows forms to the last; it is the word itself if it has none. For which words count, see
    `count_words`. Repeated rows count each. No rows give none. Other columns are ignored.
    """
    staging = Staging(spark, "spelling")
    words = staging.write(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.col("n") * times
    found = staging.write(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "near")
    # Each form occurs `times` times as often as the one before, which bounds the way to the root. Each round doubles it.
    roots, way = found.where("form is not null").select("word", F.col("form").alias("root")), 1
    longest = math.log(found.agg(F.max("n")).first()[0] or 1, times)
    while way < longest:
        roots = staging.write(roots, "roots")
        further = roots.toDF("root", "further")
        roots, way = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), 2 * way
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
