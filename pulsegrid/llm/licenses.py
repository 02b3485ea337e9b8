"""Finding licence notices in texts: MinHash bands over overlapping windows, then exact containment."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.columns import let, shingle_hashes
from pulsegrid.llm.license_notices import wordings

#: Common licence statements, and the opening of notices that go with source files.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT (notice)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files",
    "BSD (notice)": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
}
#: The opening of the full text, which shares nearly all the rest with the GPL.
AFFERO = "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"
TAG = "SPDX-License-Identifier:"
BANDS = 12
CONTAINED_PERCENT = 80


def _word_list(text: Column) -> Column:
    """Words without case and punctuation at their ends."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}.-]+|[.-]+(?![\\p{L}\\p{N}])"), "")


def _orders(shingles: Column) -> Column:
    """The shingles in each of BANDS random orders, as an array for each."""
    draw = random.Random(5)
    masks = [F.lit(draw.getrandbits(64) - (1 << 63)) for _ in range(BANDS)]

    def reordered(mask: Column) -> Column:
        return F.transform(shingles, lambda h: h.bitwiseXOR(mask))

    return F.array(*map(reordered, masks))


def _bands(orders: Column, start: Column, length: int, width: int) -> Column:
    """The least shingle of a window in each order; each is a band of its own. One is enough for one shingle."""
    return F.array(*(F.get(orders[b], start - 1) if length == 1 else F.array_min(F.slice(orders[b], start, length))
                     for b in range(BANDS if width > 1 else 1)))


def _size_classes(sizes: list[int]) -> dict[int, int]:
    """The window width for templates of each size: the largest size that is at most a quarter larger."""
    return {n: max(m for m in sizes if m <= n * 5 // 4) for n in sizes}


def _tags(docs: DataFrame) -> DataFrame:
    """Licences named by machine-readable tags, which are too short for a shingle: doc_id, license, containment, first_word."""
    parts = F.split("text", f"(?i){TAG}\\s*")
    after = docs.where(F.contains(F.lower("text"), F.lit(TAG.lower()))).select("doc_id", parts.alias("parts"), F.posexplode(parts).alias("at", "part"))
    name = F.regexp_extract("part", r"^[(\s]*([A-Za-z0-9][A-Za-z0-9.+-]*)", 1)
    return (after.where("at > 0").select("doc_id", name.alias("license"), F.lit(1.0).alias("containment"),
                                         F.size(_word_list(F.array_join(F.slice("parts", 1, F.col("at")), f" {TAG} "))).alias("first_word"))
            .where("license != ''"))


def find_licenses(spark: SparkSession, docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """`docs` (doc_id, text) with the notices that each row holds: doc_id, license, containment, first_word.

    One row for each document and notice of which it has 80 % or more of the 5-word shingles within one
    window; first_word is where the best window begins. Documents without one, with a null text or
    without words have no row; repeated rows count once. Letter case and punctuation don't matter.

    Windows start every half template, so one of them covers a notice whole. Their likeness to a notice
    of which four fifths are there is at least 0.4, and one of 12 bands of one value then meets with a
    chance above 0.997; a notice of one shingle is a window of its own. Shingles that no notice has are
    left out first, and texts with too few others for a notice have no windows of its width.

    Rows without doc_id count as one document. Without `notices`, those of this module and of `license_notices`
    are looked for, and the licence after each `SPDX-License-Identifier:` (the first, of an expression). Notices of one family
    share most of their words, so a text can have rows for several; the right one has the largest containment.
    """
    table = spark.createDataFrame(list(notices.items()) if notices else [*NOTICES.items(), ("AGPL-3.0", AFFERO), *wordings()], "license string, notice string")
    templates = [(r.license, r.template) for r in table.select(
        "license", F.array_distinct(shingle_hashes(_word_list(F.col("notice")))).alias("template")).collect() if r.template]
    classes = _size_classes([len(t) for _, t in templates])
    widths = sorted(set(classes.values()))

    least = {w: min(n for n, of in classes.items() if of == w) for w in widths}
    bands = let(_orders(F.col("template")), lambda o: F.array(*(F.array_min(o[b]) for b in range(BANDS))))
    banded = (spark.createDataFrame([(n, t, classes[len(t)]) for n, t in templates], "license string, template array<long>, width int")
              .select("license", "template", "width", F.posexplode(bands).alias("band", "value")).where("width > 1 or band = 0"))
    known = ",".join(f"{h}L" if h > -(1 << 63) else "-9223372036854775807L - 1L" for h in sorted({h for _, t in templates for h in t}))

    def windows(hashes: Column, orders: Column, count: Column, width: int) -> Column:
        """Windows with shingles of notices; each notice of that width lies within one of all windows."""
        step = -(-width // 2)
        length = width + step - 1
        starts = F.when(count * 100 >= least[width] * CONTAINED_PERCENT, F.sequence(
            F.lit(1), F.greatest(F.size(hashes) - width, F.lit(0)) + step, F.lit(step))).otherwise(F.array().cast("array<int>"))
        every = F.transform(starts, lambda at: F.struct(at.alias("at"), _bands(orders, at, length, width).alias("values")))
        return F.transform(F.filter(every, lambda w: w["values"][0].isNotNull()), lambda w: F.struct(
            F.lit(width).alias("width"), (w["at"] - 1).alias("first_word"), F.slice(hashes, w["at"], length).alias("shingles"), w["values"].alias("values")))

    hashed = docs.select("doc_id", shingle_hashes(_word_list(F.col("text"))).alias("hashes"))
    met = let(F.expr(f"transform(hashes, h -> if(h in ({known}), h, null))"), lambda h: let(F.size(F.array_compact(h)), lambda n: F.when(n > 0, let(
        _orders(h), lambda o: F.concat(*(windows(h, o, n, w) for w in widths))))))
    found = (hashed.select("doc_id", F.explode(met).alias("w")).select("doc_id", "w.*")
             .select("doc_id", "width", "first_word", "shingles", F.posexplode("values").alias("band", "value")))
    matched = found.join(F.broadcast(banded), ["width", "band", "value"])
    contained = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    verified = matched.select("doc_id", "license", contained.alias("containment"), "first_word").where(F.col("containment") * 100 >= CONTAINED_PERCENT)
    return ((verified if notices else verified.union(_tags(docs)))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"),
                                              F.max_by("first_word", F.struct("containment", -F.col("first_word"))).alias("first_word")))
