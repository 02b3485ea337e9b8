"""Fingerprints of texts as Merkle trees over sections and paragraphs.

Sections end at line breaks, paragraphs at the end of a sentence or after a word that ends in one of
a few letters, so an edit moves no boundary elsewhere. A paragraph's digest hashes its text, a
section's the digests of its paragraphs, and the root's those of the sections. A fingerprint is
written `root:section=paragraph,paragraph;section=...`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.columns import let, range_of

SECTION_END = "(?<=\n)"
PARAGRAPH_END = "(?<=[.!?] )|(?<=[dglmuy] )"
BLOCKS = 256
BLOCK_BYTES = 64 << 20


def fingerprint(text: Column) -> Column:
    """The tree of a text; a null text is empty. Texts are equal if and only if roots are, but for hash collisions."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), lambda s: F.array_join(
        F.transform(F.split(s, PARAGRAPH_END), lambda p: F.lpad(F.lower(F.hex(F.xxhash64(p))), 16, "0")), ","))
    named = F.transform(sections, lambda s: F.concat(F.substring(F.md5(s), 1, 16), F.lit("="), s))
    return let(named, lambda t: F.concat(
        F.substring(F.sha2(F.array_join(F.transform(t, lambda s: F.substring(s, 1, 16)), ""), 256), 1, 32), F.lit(":"), F.array_join(t, ";")))


def paragraphs(tree: Column) -> Column:
    """The distinct paragraph digests of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(tree, F.lit("([0-9a-f]{16})(?!=)(?=[,;]|$)"), F.lit(1)))


def likeness(one: Column, two: Column) -> Column:
    """1 for equal roots, else the share of paragraphs that two fingerprints have in common (Dice)."""
    return F.when(F.substring(one, 1, 32) == F.substring(two, 1, 32), 1.0).otherwise(
        let(F.struct(paragraphs(one).alias("a"), paragraphs(two).alias("b")), lambda t:
            2.0 * F.size(F.array_intersect(t.a, t.b)) / (F.size(t.a) + F.size(t.b))))


def edits(before: Column, after: Column) -> Column:
    """Where the tree `after` differs from `before`: an array of section and paragraph (both from 0), in order.

    Sections with digests of `before` are skipped whole, so only differing branches are looked into. Equal
    roots give an empty array. What was only taken out shows as nothing, as it has no place in `after`.
    """
    def sections(tree: Column) -> Column:
        return F.split(F.substring_index(tree, ":", -1), ";")

    def changed(known: Column) -> Column:
        return F.flatten(F.transform(sections(after), lambda s, i: F.when(
            F.array_contains(known.sections, F.substring_index(s, "=", 1)), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(F.filter(
                F.transform(F.split(F.substring_index(s, "=", -1), ","), lambda p, k: F.when(
                    ~F.array_contains(known.paragraphs, p), F.struct(i.alias("section"), k.alias("paragraph")))), lambda e: e.isNotNull()))))

    of_before = F.struct(F.transform(sections(before), lambda s: F.substring_index(s, "=", 1)).alias("sections"), paragraphs(before).alias("paragraphs"))
    return F.when(F.substring(before, 1, 32) == F.substring(after, 1, 32), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(let(of_before, changed))


def with_next_text(spark: SparkSession, docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """`docs` (doc_id, text) with `next_text`, that of the next doc_id; after the last comes the first.

    Blocks of neighbouring ids are ordered on their own, so texts are shuffled once and no task holds
    them all. Unless `blocks` says how many, there are BLOCKS, or more with a mean of BLOCK_BYTES of text. Rows of equal id are ordered by a hash of their text; null ids come first.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    low = -(1 << 63)
    order = F.coalesce("doc_id", F.lit(low))
    if blocks is None:
        blocks = max(BLOCKS, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    bounds = rows.agg(F.percentile_approx(order, [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0] or []
    bounds = sorted(set(bounds))
    block = range_of(order, bounds)
    rows = rows.withColumns({"block": block, "place": order})
    starts = sorted(rows.groupBy("block").agg(F.min("place").alias("place")).collect())  # at most one row a block
    firsts = (rows.where(F.col("place").isin([r.place for r in starts])).groupBy("place")
              .agg(F.min_by("text", F.xxhash64("text")).alias("first_text")))
    after = spark.createDataFrame([(a.block, b.place) for a, b in zip(starts, starts[1:] + starts[:1], strict=True)], "block int, place long")
    firsts = after.join(firsts, "place").select("block", "first_text")
    following = Window.partitionBy("block").orderBy("place", F.xxhash64("text"))
    return (rows.withColumn("next_text", F.lead("text").over(following)).join(firsts, "block", "left")
            .select("doc_id", "text", F.coalesce("next_text", "first_text").alias("next_text")))
