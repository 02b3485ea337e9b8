"""Jobs over the tables of one data folder, with the settings used in production.

Each takes the session and the folder that holds `documents.parquet` (and `labels.parquet`).
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (
    alignment,
    chat,
    lexicon,
    licenses,
    line_rules,
    merkle,
    packing,
    quality_model,
    sharding,
    similar,
    spelling,
    token_counts,
    token_files,
)
from pulsegrid.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and report each document as read back from them."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    token_files.write_token_files(spark, _documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.similar_groups(spark, _documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of all documents."""
    histogram = token_counts.length_histogram(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return token_counts.context_limits(spark, histogram)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def lexicon_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with the lexicon of frequent words and decoded again, as digests."""
    coded = lexicon.encode_and_decode(spark, _documents(spark, folder), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' measures and verdict for every document."""
    return line_rules.judge_documents(spark, _documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed")


def fingerprinted_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose latter half comes from the next document."""
    rows = merkle.with_next_text(spark, _documents(spark, folder))
    n = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"),
                      F.expr("substring(next_text, 1, int(char_length(text) div 2))"))
    return (rows.withColumns({"n_chars": n.cast("long"), "edited": edited})
            .withColumns({"fingerprint": merkle.fingerprint(F.col("text")), "edited_fingerprint": merkle.fingerprint(F.col("edited")),
                          "next_fingerprint": merkle.fingerprint(F.col("next_text")), "edited_sha256": F.sha2("edited", 256)})
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    merkle.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    merkle.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licenses.find_licenses(spark, _documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of near-equal size."""
    return sharding.assign_shards(spark, _documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labels outside the held-out third."""
    scored = quality_model.score_documents(spark, _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer overlap in every document."""
    return alignment.compare_tokenizers(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def word_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The words of `docs` (text) with their usual forms."""
    return spelling.spelling_variants(spark, docs).select("word", "form", "root", "n", "n_near", "form_n")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns arrive in order and are hashed as they come."""
    current, turns, chars, learned = None, 0, 0, 0
    whole = loss = None

    def row() -> pa.RecordBatch:
        values = (current, turns, whole.hexdigest(), learned, loss.hexdigest(), chars)
        return pa.RecordBatch.from_pylist([dict(zip([c.split()[0] for c in DIGESTS.split(", ")], values, strict=True))], DIGEST_TYPES)

    for batch in batches:
        out = []
        for turn in batch.to_pylist():
            if whole is None or turn["conv_id"] != current:
                out += [row()] if whole else []
                current, turns, chars, learned, whole, loss = turn["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            whole.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss.update(turn["learned"].encode())
            turns, chars, learned = turns + 1, chars + turn["formatted_chars"], learned + len(turn["learned"])
        yield from out
    if whole:
        yield row()


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGEST_TYPES = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in DIGESTS.split(", ")])


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """`turns` formatted for training and read back from the tokens, as digests of each conversation."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    found = chat.read_turns(spark, chat.format_conversations(spark, turns, tokenizer), tokenizer)
    return found.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").mapInArrow(_digest, DIGESTS)
