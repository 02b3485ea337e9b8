"""Quality rules: repetition within a text, and lines that a host repeats across its documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.columns import let, shingle_hashes, words
from pulsegrid.session import Staging

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LINE_LIMIT = 10
WINDOW = 5


def _repeated_words(found: Column) -> Column:
    """How many words lie in windows of five words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
        before = let(ordered, lambda s: F.zip_with(s, F.concat(none, F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0)))),
                                                   lambda a, b: F.struct(a.alias("a"), (a.h == b.h).alias("same"))))
        both = let(before, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a.same | b.same, a.a.i)))
        starts = F.array_sort(F.filter(both, lambda i: i.isNotNull()))
        steps = let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(found) < WINDOW, 0).otherwise(let(shingle_hashes(found, WINDOW), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Each row of `docs` (doc_id, text, source) with counts of its text, and its lines for comparison.

    `lines` holds for each line with a word: a hash of its words in lower case, and its number of words.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")
    hashed = F.transform(lines, lambda x: let(words(F.lower(x)), lambda w: F.struct(F.xxhash64(w).alias("line"), F.size(w).alias("words"))))
    counted = let(words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                          _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").alias("host"), counted.alias("counted"),
        F.char_length(bare).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"), hashed.alias("lines"),
    ).select("doc_id", "text_key", "host", "counted.*", "word_chars", "n_symbols", "n_dup_lines", "lines")


def frequent_lines(measured: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """(host, line) of lines that more than `limit` distinct documents of a host hold.

    Documents of the same text count as one: exact copies don't make each other's lines boilerplate. Each
    line is first counted once a text, so a very common line is spread over many tasks.
    """
    held = measured.select("host", "text_key", F.explode("lines").alias("at")).select("host", "at.line", "text_key").distinct()
    return held.groupBy("host", "line").count().where(F.col("count") > limit).select("host", "line")


def judge_documents(spark: SparkSession, docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """Every row of `docs` (doc_id, text, source) with its measures, `base_failed` and `kept`.

    Base: at least ten words, and at most a fifth of them in repeated runs of five. Lines above the host's
    limit are then taken out; a document that keeps less than half of its words, or fewer than ten, is
    rejected. A null text has no words; documents without a source share one host. `text_key`
    (the text's xxhash64) and doc_id together name a row's content.
    """
    staging = Staging(spark, "line-rules")
    measured = staging.write(text_measures(docs).withColumn("row", F.monotonically_increasing_id()), "measured")
    common = frequent_lines(measured, limit).withColumnsRenamed({"host": "on", "line": "common"})
    lines = measured.select("row", "host", F.explode("lines").alias("at")).select("row", "host", "at.line", "at.words")
    removed = (lines.join(common, F.expr("host <=> on and line = common")).groupBy("row")
               .agg(F.sum("words").alias("n_removed")))
    n, left = F.col("n_words"), F.col("n_words") - F.col("n_removed")
    return (measured.join(removed, "row", "left").withColumns({
        "n_removed": F.coalesce("n_removed", F.lit(0)),
        "base_failed": (n < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > n * MOST_REPEATED_PERCENT)})
        .withColumn("kept", ~F.col("base_failed") & (left * 2 >= n) & (left >= LEAST_WORDS)).drop("row", "lines"))
