"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents that the one before has kept, and the folder of the tables;
its result is written and read again before the next one starts. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import line_rules, packing, quality_model, similar
from pulsegrid.session import Staging


#: The row of a named text, whatever other columns the documents have.
SAME = "named.text_key = xxhash64(docs.text) and named.doc_id <=> docs.doc_id"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` but for those whose id and text (by its hash) are in `rejected` (doc_id, text_key)."""
    return docs.alias("docs").join(rejected.select("doc_id", "text_key").distinct().alias("named"), F.expr(SAME), "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts, and those that are mostly lines common on their host.

    Null and empty texts have too few words and go. Repeated rows share their verdict.
    """
    return _without(docs, line_rules.judge_documents(spark, docs).where("not kept"))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier scores below one half. Equal texts have equal scores; null ones count as empty."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, quality_model.score_documents(spark, docs, labels).where("score < 0.5"))


def join_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest id, once if its row repeats.

    Groups go by text alone, so different texts under one id, or without any, all stay. Texts without words stay too.
    """
    staging = Staging(spark, "near-copies")
    groups = staging.write(similar.similar_groups(spark, docs).where("component is not null"), "groups")
    first = staging.write(
        groups.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows")).groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")).alias("first")).select("first.*"), "first")
    others = groups.alias("all").join(first.alias("kept"), F.expr("all.text_key = kept.text_key and all.doc_id <=> kept.doc_id"), "left_anti")
    kept, again = _without(docs, others), first.where("rows > 1")
    if again.isEmpty():
        return kept
    again = again.alias("named")
    once = kept.alias("docs").join(again, F.expr(SAME), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.alias("docs").join(again, F.expr(SAME), "left_anti").unionByName(once)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, each document ending with id 1. Each row is packed, null texts as that id alone."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", classify_quality),
    ("near copies", join_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    staging, docs = Staging(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
