import pytest

LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(12_000))

#: Texts made up for these tests: empty, blank, repeated and very long ones, odd spaces, and strings of special tokens.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today."),
    (2, "the QUICK  brown fox\njumps over the lazy dog near the old river bank today."),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, LONG),
    (7, "It's 12:45, isn't it?  Don't\r\n\r\nsay  'no'... ÄÖÜ ß ñandú 東京 🙂 é"),
    (8, "a <|endoftext|> b <|startoftext|>c d  e\x1cf\x85g  "),
    (9, "one two"),
    (9, "one two"),
    (9, "another text under the same id, which tables may hold after a careless merge of two sources"),
    (None, "a text without an id that has some ten words or rather more of them"),
    (-7, "Released under the MIT License."),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd rows, and a column whose name the operators use themselves."""
    rows = [(i, t, "en", None if n % 5 == 0 else f"host{n % 2}", "clash") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
