"""Exact similarity join of documents on their word shingles, by partition signatures.

Two documents link when their sets of 5-word shingles have a Jaccard likeness of 0.8 or more. If
sets of a and b shingles link, at most (a + b) / 9 shingles are in only one of them. The shingle
domain is dealt into more parts than that (by size band, so parts stay full), and the content of a
part is one signature. Linked sets therefore agree on some non-empty parts, and on one of the first
q in any order that depends on the content alone, where q exceeds the largest possible difference.
Each set emits these q signatures, fullest parts first, as those say most.

Copies are one node: a document is known by a 64-bit hash of its shingle set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.shingles import mix, shingle_set
from pulsegrid.session import Staging

SPREAD = 1.2
PARITY_WORDS = 8


def node_of(shingles: np.ndarray) -> int:
    """The 64-bit name of a shingle set."""
    with np.errstate(over="ignore"):
        sums = mix(shingles).sum() ^ mix(np.uint64(len(shingles)) + np.bitwise_xor.reduce(mix(shingles + np.uint64(7))))
        return int(np.array(sums, dtype=np.uint64).view(np.int64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit a bin: whether it holds an odd number of shingles. Bits that differ never exceed shingles that do."""
    odd = np.bincount((mix(shingles ^ np.uint64(5)) % np.uint64(64 * PARITY_WORDS)).astype(np.int64),
                      minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(shingles: np.ndarray) -> np.ndarray:
    """What a set of shingles emits, for each size band in which it can meet a partner."""
    size = len(shingles)
    needed = (size + 5 * size // 4) // 9 + 1
    out = []
    for band in {size.bit_length(), (-(-4 * size // 5)).bit_length()}:
        largest = 5 * (1 << band) // 4
        parts = int(SPREAD * (2 * largest // 9 + 1)) + 3
        part = (mix(shingles + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, hashed = part[order], mix(shingles[order] ^ np.uint64(77))
        first = np.flatnonzero(np.diff(part, prepend=-1))
        filled = np.diff(first, append=size)
        content = np.add.reduceat(hashed, first)
        names = part[first]
        if len(first) < needed:  # two such sets may agree on nothing but empty parts, so these count as well
            empty = np.setdiff1d(np.arange(parts), names)
            names, filled = np.append(names, empty), np.append(filled, np.zeros(len(empty), np.int64))
            content, needed = np.append(content, np.zeros(len(empty), np.uint64)), parts
        signature = mix(content + mix(np.uint64(band << 32) + names.astype(np.uint64)))
        out.append(signature[np.lexsort((signature, -filled))[:needed]])
    return np.concatenate(out).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node, set size, parity bits and signatures of each text; a task emits the signatures of a node once."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            piece = batch.slice(at, 500)
            nodes, sizes, bits, signs = [], [], [], []
            for text in piece.column("text"):
                found = shingle_set(text.as_py())
                sizes.append(len(found))
                node = node_of(found) if len(found) else None
                new = node is not None and node not in seen
                seen.add(node)
                nodes.append(node)
                bits.append(parity(found) if new else None)
                signs.append(signatures(found) if new else None)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(nodes, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "node", "n_shingles", "parity", "signatures"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            sets = [shingle_set(text.as_py()) for text in batch.column("text").slice(at, 500)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])


def _may_link(a: str, b: str) -> Column:
    """False only if the parity bits prove that two sets differ too much, or their sizes do."""
    odd = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                                  for i in range(PARITY_WORDS)])
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (odd * 9 <= x + y) & (x * 5 >= y * 4) & (y * 5 >= x * 4)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a likeness of 0.8 or more, counted exactly."""
    one, two = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(one, "a").join(two, "b")
            .where(common * 180 >= (F.size("a_set") + F.size("b_set")) * 80).select("a", "b"))


def similar_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group `docs` (doc_id, text) by links: doc_id, text_key, n_shingles, component_id, component for each row.

    `component_id` is the smallest doc_id that a document reaches by links. Texts without a word link
    with nothing and keep their own id. Repeated ids and rows each give a row; a null id never names a
    group that has another one. Other columns are ignored. `text_key` is the text's xxhash64. `component`
    names the group by its texts alone, whatever their ids; it is null for texts without a word.

    Signatures are shuffled once; those that only one set has end there. In each shared signature,
    the set that shares most signatures is compared with the rest, which joins nearly all of a group
    without its pairs. What is then still in different components is compared pair by pair, unless
    the parity bits rule it out, so no link between different texts is lost.
    """
    staging = Staging(spark, "similar")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    described = staging.write(texts.mapInArrow(
        _describe, "doc_id long, text_key long, node long, n_shingles long, parity array<long>, signatures array<long>"),
        "described")

    from pyspark.sql import Window
    same = Window.partitionBy("signature")
    shared = staging.write(
        described.where("signatures is not null").select(F.explode("signatures").alias("signature"), "node")
        .withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
        .where("low < high").select("signature", "node").distinct(), "shared")

    # The node's bits and the number of signatures that it shares, by which the centre of a group is chosen.
    facts = (described.where("signatures is not null").groupBy("node")
             .agg(F.first("parity").alias("parity"), F.first("n_shingles").alias("n_shingles")))
    nodes = staging.write(shared.groupBy("node").agg(F.count("*").alias("degree")).join(facts, "node"), "nodes")
    centres = (shared.join(nodes.select("node", "degree"), "node").groupBy("signature")
               .agg(F.max_by("node", F.col("degree") * 2 + F.pmod("node", F.lit(2))).alias("centre")))
    spokes = shared.join(centres, "signature").where("node != centre").select("centre", "node").distinct()
    spokes = staging.write(_pairs(spokes.toDF("a", "b"), nodes), "spokes")

    # The texts of nodes that share a signature, each read once.
    wanted = (described.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("of"))
              .join(nodes.select("node"), "node", "left_semi").select("of.doc_id", "of.text_key"))  # copies are one row before the join
    found = texts.alias("t").join(wanted.alias("w"), F.expr("t.text_key = w.text_key and t.doc_id <=> w.doc_id"),
                                  "left_semi")
    sets = staging.write(found.dropDuplicates(["doc_id", "text_key"]).select("text")
                         .mapInArrow(_sets, "node long, shingles array<long>"), "sets")

    links = staging.write(_linked(spokes, sets), "links")
    joined = staging.write(connected_components(links, staging), "joined")
    placed = (shared.join(nodes, "node").join(joined, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = staging.write(placed.join(mixed.select("signature"), "signature", "left_semi"), "open")
    rest = (open_.alias("a").join(open_.alias("b"), F.expr("a.signature = b.signature and a.node < b.node "
                                                          "and a.component != b.component") & _may_link("a", "b"))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
            .join(spokes, ["a", "b"], "left_anti"))
    more = staging.write(_linked(rest, sets), "links")
    if not more.isEmpty():
        joined = staging.write(connected_components(links.union(more), staging), "joined")

    first = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    whole = first.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = whole.join(joined.select("component").distinct(), "component", "left_semi").groupBy("component").agg(
        F.min("first").alias("component_first"))
    named = whole.join(least, "component", "left").select("node", F.coalesce("component_first", "first").alias("component_id"), "component")
    members = described.select("doc_id", "text_key", "node", "n_shingles")
    result = staging.write(
        members.join(named, "node", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"), "groups")
    staging.clear(keep=(result,))
    return result


def _pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pairs with the smaller node first, without those that the bits rule out."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (pairs.alias("p").join(nodes.alias("x"), F.expr("p.a = x.node")).join(nodes.alias("y"), F.expr("p.b = y.node"))
            .where(_may_link("x", "y")).select("p.a", "p.b"))
