"""Operators on whole documents against plain Python versions."""

import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import licenses, line_rules, merkle, quality_model, sharding, similar

from .conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_groups(rows):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [(i, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def varied_copies(seed):
    """Made-up texts of random words in families; members differ in a few places, near the limit of likeness."""
    draw, rows = random.Random(seed), []
    for _ in range(25):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 5, 7, 12, 30, 60, 130, 300]))]
        for _ in range(draw.randrange(1, 9)):
            own = list(words)
            for _ in range(draw.randrange(0, 1 + len(words) // 25 + 1)):
                own[draw.randrange(len(own))] = f"x{draw.randrange(99)}"
            rows.append((len(rows) * 3 + 1, " ".join(own[: len(own) - draw.randrange(0, 2)])))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_groups_equal_all_pairs(spark, seed):
    rows = varied_copies(seed)
    got = similar.similar_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).drop("text_key", "component").collect()
    assert sorted(map(tuple, got)) == sorted(brute_groups(rows))


def test_similar_groups_of_odd_rows(spark, docs, empty):
    got = similar.similar_groups(spark, docs)
    assert got.count() == len(TEXTS)
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[2].component_id == 1 and by_id[3].n_shingles == 0 and by_id[5].component_id == 5 and by_id[None].component_id is None
    assert similar.similar_groups(spark, empty).isEmpty()


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_plain_ones(spark, docs, empty):
    more = [(100, "a b c d e f a b c d e x a b c d e"), (101, "x x x x x x x"), (102, "same line\nsame line\n\n # * |\nsame line ")]
    table = docs.select("doc_id", "text", "source").union(spark.createDataFrame([(*r, "h") for r in more], "doc_id long, text string, source string"))
    got = line_rules.judge_documents(spark, table)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == sorted(((i, *measures(t)) for i, t in TEXTS + more), key=str)
    assert got.where("base_failed and kept").isEmpty()
    assert line_rules.judge_documents(spark, empty).isEmpty()


def test_common_lines_deplete_documents(spark):
    banner = "accept all cookies to read on and sign up for our daily letter today"
    rows = [(i, f"{banner}\nown text {i} here", "h") for i in range(12)]
    rows += [(100 + i, f"{banner}\n" + " ".join(f"long{i}x{k}" for k in range(40)), "h") for i in range(3)]
    rows += [(200 + i, f"intro\n{' '.join(f'copy{k}' for k in range(30))}\nend", "h") for i in range(30)]  # copies of one text
    rows += [(300, f"{banner}\nelsewhere", "other")]
    kept = {r.doc_id for r in line_rules.judge_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(100, 103), *range(200, 230), 300}


def test_common_lines_are_counted_by_document(spark):
    footer = "read our terms of use before you go on\nall rights of this page are kept by us\nwrite to the desk for any other use"
    rows = [(i, f"own words {i} of a page\n{footer}", "h") for i in range(11)]  # the footer's lines always have the same neighbours
    chorus = "a line that one long song has again and again between its verses"
    rows += [(50, "\n".join(f"{chorus}\nverse {i} {' '.join(f'v{i}x{k}' for k in range(9))}" for i in range(14)), "h")]
    rows += [(60 + i, f"{footer}\nfew own words {i}", "small") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = {r.doc_id: r.n_removed for r in line_rules.judge_documents(spark, table).collect()}
    assert removed == {**dict.fromkeys(range(11), len(footer.split())), 50: 0, **dict.fromkeys(range(60, 70), 0)}


def test_next_text_follows_ids(spark, docs):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)]
    got = merkle.with_next_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), blocks=9).collect()
    texts = dict(rows)
    assert {r.doc_id: r.next_text for r in got} == {i: texts[(i + 1) % 101] for i in texts}
    assert merkle.with_next_text(spark, docs).count() == len(TEXTS)
    assert merkle.with_next_text(spark, docs.limit(0)).isEmpty()


def test_fingerprints_tell_edits(spark):
    base = "First part. It has some sentences. They are short.\nSecond section here. It ends well.\nThird one. Last words."
    texts = [base, base, base.replace("ends well", "ended badly"), "Nothing of the kind. At all!", "", None]
    rows = spark.createDataFrame([(i, base, t) for i, t in enumerate(texts)], "i int, base string, text string")
    tree = merkle.fingerprint(F.col("text"))
    got = rows.select("i", tree.alias("f"), merkle.likeness(merkle.fingerprint(F.col("base")), tree).alias("n")).orderBy("i").collect()
    assert got[0].f == got[1].f and len({r.f for r in got}) == 4 and got[4].f == got[5].f
    assert got[0].n == 1 and 0.5 < got[2].n < 1 and got[3].n == 0 == got[4].n
    sections = [r.f.split(":")[1].split(";") for r in got[:3]]
    assert [a == b for a, b in zip(sections[0], sections[2], strict=True)] == [True, False, True]  # the edited branch


def test_edits_are_located(spark):
    texts = ("One line. Second sentence here.\nAnother line.\nLast one.", "One line. Second phrase here.\nAnother line.\nNew. Last one.")
    rows = spark.createDataFrame([texts, (texts[0], texts[0]), ("", None)], "a string, b string")
    places = merkle.edits(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))
    found = [[tuple(e) for e in r[0]] for r in rows.select(places).collect()]
    assert {s for s, _ in found[0]} == {0, 2} and (2, 0) in found[0] and (0, 0) not in found[0]
    assert found[1:] == [[], []]


def test_rows_of_very_common_texts_are_numbered_in_pieces(spark):
    rows = spark.range(30_000).selectExpr("id doc_id", "if(id % 3 = 0, '', repeat(cast(id as string), 40)) text")
    got = sharding.assign_shards(spark, rows, 4)
    found = got.toPandas()
    assert found[found["size"] == 16].shard.nunique() == 1  # equal texts stay together
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    load = found.groupby("shard")["size"].sum()
    assert load.max() < 1.02 * load.min()


def test_short_license_tags_are_found(spark):
    rows = [(1, "// SPDX-License-Identifier: MIT\nint x;"), (2, "a b\nspdx-license-identifier: (Apache-2.0 OR MIT) SPDX-License-Identifier:"), (3, None),
            (4, "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007\n and so on")]
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(1, "MIT", 0), (2, "Apache-2.0", 2)} <= got and (4, "AGPL-3.0", 0) in got and not any(i == 3 for i, _, _ in got)


def test_shards_are_even_and_whole(spark, docs, empty):
    draw = random.Random(4)
    rows = [(i, "x" * draw.randrange(1, 400) + str(i)) for i in range(6000)]
    rows += [(10_000 + i, "a text with very many copies " * 6) for i in range(3000)] + [(20_000 + i, f"pair {i % 500}") for i in range(1000)]
    got = sharding.assign_shards(spark, spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(got) == len(rows) and set(got.shard) == set(range(8))
    load = got.groupby("shard")["size"].sum()
    assert load.max() < 1.03 * load.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    texts = dict(rows)
    assert all(c == zlib.crc32(texts[i].encode()) and n == len(texts[i].encode()) + 16 for i, n, c in zip(got.doc_id, got["size"], got.text_crc32, strict=True))
    assert got[got.doc_id >= 20_000].groupby("text_key").shard.nunique().max() == 1
    assert sharding.assign_shards(spark, docs).count() == len(TEXTS)
    assert sharding.assign_shards(spark, empty).isEmpty()


def test_licenses_are_found_in_any_place(spark, docs, empty):
    draw = random.Random(6)
    rows, want = [], set()
    for i, (name, notice) in enumerate([*licenses.NOTICES.items()] * 8):
        words = [f"w{draw.randrange(9999)}" for _ in range(draw.randrange(0, 120))]
        at = draw.randrange(len(words) + 1)
        rows.append((i, " ".join([*words[:at], notice.upper() if i % 2 else notice, *words[at:]])))
        want.add((i, name))
    got = licenses.find_licenses(spark, spark.createDataFrame([*rows, (999, "licensed under nothing at all, sorry")], "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in got.where("containment = 1").collect()} == want
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(spark, docs).collect()] == [(-7, "MIT")]
    assert licenses.find_licenses(spark, empty).isEmpty()


def test_usual_wordings_of_licenses_are_found(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    full = (Path(licenses.__file__).parent / "license_texts" / "GPL-3.0.txt").read_text()
    texts = [("MIT", "Licensed under the MIT License"), ("GPL-3.0", gnu.format("General Public License")), ("LGPL-3.0", gnu.format("Lesser General Public License")),
             ("AGPL-3.0", gnu.format("Affero General Public License")), ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
             ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
             ("CC0-1.0", "The data are released under the CC0 license."), ("GPL-3.0", full[len(full) // 10 :])]
    got = licenses.find_licenses(spark, spark.createDataFrame([(i, f"some words before it {t} and after") for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    best = {i: max((r.containment, r.license) for r in got if r.doc_id == i)[1] for i in {r.doc_id for r in got}}
    assert best == {i: name for i, (name, _) in enumerate(texts)}


def test_changed_licenses_are_hardly_ever_missed(spark):
    draw, notices, rows = random.Random(7), {}, []
    for n in range(20):  # made-up notices of 16 shingles
        notices[f"n{n}"] = " ".join(f"n{n}w{k}" for k in range(20))
        for i in range(150):
            words = [f"w{draw.randrange(10**9)}" for _ in range(70)]
            at = draw.randrange(50)
            words[at : at + 17] = notices[f"n{n}"].split()[3:] if i % 2 else notices[f"n{n}"].split()[:17]
            rows.append((len(rows), " ".join(words)))
    found = licenses.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string"), notices).count()
    assert found >= 0.997 * len(rows)


def test_classifier_on_held_out_documents(spark, docs, empty):
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(1500):
        good = draw.random() < 0.7
        words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(draw.randrange(20, 90))]
        rows.append((i, " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)))
        labels.append((i, int(good)))
    table, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    held = quality_model.score_documents(spark, table, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert set(held.doc_id) == {i for i in range(1500) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert ((held.score >= 0.5) == (held.quality == 1)).mean() > 0.97 and held.score.between(0, 1).all()
    assert quality_model.score_documents(spark, docs, labels).where("score between 0 and 1").count() == len(TEXTS)
    assert quality_model.score_documents(spark, docs, labels.limit(0)).where("score = 0.5").count() == len(TEXTS)
    assert quality_model.score_documents(spark, empty, labels).isEmpty()


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 6, 7, 9, None}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 3


def test_near_copies_are_told_by_text_not_by_id(spark):
    import corpus_pipeline

    texts = [" ".join(f"t{t}w{k}" for k in range(30)) for t in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, f"{texts[1]} more"), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]),
            (5, f"{texts[0]} more"), (None, ""), (None, None), (7, " "), (7, " ")]
    kept = corpus_pipeline.join_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    wordless = [(None, ""), (None, None), (7, " "), (7, " ")]
    assert Counter(map(tuple, kept)) - Counter([(None, texts[1]), (None, f"{texts[1]} more")]) == Counter([(5, f"{texts[0]} more"), (7, texts[2]), (7, texts[3]), *wordless])
    assert len(kept) == 8
