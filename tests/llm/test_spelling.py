"""Spelling variants against a comparison of all words with each other. The words are made up."""

import random
import re
from collections import Counter

import pytest

from pulsegrid.llm import spelling


def edits(a, b):
    """Whether two words differ by one edit, from the definition."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeéÿ×", k=pick.randint(5, 10))) for _ in range(300)] + ["x" * 3000, "x" * 3001]
    words += [w[:i] + c + w[i + k :] for w in words[:150] for i, c, k in [(pick.randrange(len(w)), pick.choice("abé"), pick.randint(0, 1))]]
    texts = [" ".join(w.upper() if pick.random() < 0.2 and w.isascii() else w for w in pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=400))
             for _ in range(30)]
    return [None, "", " 1\n", *texts, texts[0], "colours, colours; colours " * 7 + "colors colors", "x" * 3000 + " " + "x" * 3001 + "\n" + "x" * 3000 + "-" + "x" * 3001]


@pytest.mark.parametrize("subtree", [100_000, 3])
def test_variants_equal_all_comparisons(spark, texts, subtree, monkeypatch):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, n string").repartition(3)
    got = {tuple(r) for r in spelling.spelling_variants(spark, docs).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
    assert any(form.values())


def test_forms_are_followed_to_the_last(spark):
    rows = [("walkings " * 2,), ("walkingz " * 20,), ("walkinzz " * 200,), ("walkizzz " * 2000,)]
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(spark, spark.createDataFrame(rows, "text string")).collect()}
    assert got == {"walkings": ("walkingz", "walkizzz"), "walkingz": ("walkinzz", "walkizzz"), "walkinzz": ("walkizzz", "walkizzz"), "walkizzz": (None, "walkizzz")}


def test_no_documents(spark, empty):
    assert spelling.spelling_variants(spark, empty).isEmpty()
