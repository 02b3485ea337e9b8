"""Column helpers for texts, made of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. None of a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def shingle_hashes(found: Column, width: int = 5) -> Column:
    """A hash of each run of `width` words, in order; of all words if there are fewer, none if there are none."""
    return let(found, lambda w: F.when(F.size(w) > width, F.transform(
        F.sequence(F.lit(1), F.size(w) - (width - 1)), lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(width)))))
        .when(F.size(w) > 0, F.array(F.xxhash64(*(F.get(w, F.lit(k)) for k in range(width))))).otherwise(F.array().cast("array<long>")))


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending `bounds` are below a number, found in two steps of about the root of how many there are."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    group = F.size(F.filter(F.array(*(F.lit(g[-1]) for g in groups)), lambda b: b < value))
    within = F.element_at(F.array(*(F.array(*map(F.lit, g)) for g in groups)), F.least(group + 1, F.lit(len(groups))))
    return F.when(group == len(groups), len(bounds)).otherwise(group * step + F.size(F.filter(within, lambda b: b < value)))
