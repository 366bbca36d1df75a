"""How a corpus's quality filters interact: what each removes in every order of applying them.

Which filters a document fails is all that matters, so documents are counted by
that mask.  What a mask means for every step of every order is written once into one
wide integer, a field for each step.  Adding up the integers of a part, each times the
number of its documents, gives all steps' counts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import ship_package

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Bytes of a field: as wide as Spark's longs, so that no count runs into the next field.
_FIELD = 8

_COUNTS = ("kept", "removed", "redundant", "unique_fails")


def failed_text_filters(text: Column) -> list[Column]:
    """Whether a text fails filters A to D, each true or false.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3 % of the
    characters are capital letters A-Z.  D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


@cache
def packed_outcomes(mask: int) -> dict[str, int]:
    """What a document that fails the filters of ``mask`` counts for, per kind of count:
    an integer with a field for each step of each order."""
    fields = {name: bytearray() for name in _COUNTS}
    for order in ORDERS:
        removed = False
        for letter in order:
            fails = bool(mask >> FILTERS.index(letter) & 1)
            outcome = {
                "kept": not (removed or fails),
                "removed": fails and not removed,
                "redundant": fails and removed,
                "unique_fails": mask == 1 << FILTERS.index(letter),
            }
            removed |= fails
            for name, counts in outcome.items():
                fields[name] += int(counts).to_bytes(_FIELD, "little")
    return {name: int.from_bytes(packed, "little") for name, packed in fields.items()}


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of packed integers."""
    return np.frombuffer(total.to_bytes(_FIELD * len(ORDERS) * len(FILTERS), "little"), dtype="<i8")


def _steps(part: str, masks: list) -> pd.DataFrame:
    def total(name: str, count: str) -> np.ndarray:
        return unpack(sum(packed_outcomes(m["mask"])[name] * m[count] for m in masks))

    letters = np.array([letter for order in ORDERS for letter in order])
    out = pd.DataFrame({"part": part, "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": list(range(1, len(FILTERS) + 1)) * len(ORDERS)})
    for name in _COUNTS:
        out[name] = total(name, "docs")
    out["good_lost"] = total("removed", "good")
    out["toxic_lost"] = total("removed", "toxic")
    out["shapley"] = out["removed"].groupby(letters).transform("sum")
    return out


def _audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part, masks in zip(frame["part"], frame["masks"]):
            yield _steps(part, masks)


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``mask`` of failed filters: ``docs``, and of these ``good`` and ``toxic`` ones.

    Copies collapse where they are read: what a text fails is worked out for each row,
    but rows with equal texts, parts and labels travel as one.
    """
    text = F.coalesce("text", F.lit(""))
    failed = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed_text_filters(text))]
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        sum(failed[1:], failed[0]).alias("mask"),
    )
    known = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    labelled = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = labelled.groupBy("content", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    # One row of each text isn't a copy of an earlier one.
    earliest = Window.partitionBy("content").orderBy(F.asc_nulls_last("least"), "part", "good", "toxic")
    first = (F.row_number().over(earliest) == 1).cast("int")
    copy = 1 << FILTERS.index("E")
    split = alike.withColumn("first", first).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("mask", F.col("first").cast("long").alias("n")),
                F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("first")).alias("n")),
            )
        ).alias("of"),
    )
    return split.groupBy("part", "of.mask").agg(
        F.sum("of.n").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("of.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("of.n")).otherwise(0)).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order of the five, per language.

    Filters A to D are those of :func:`failed_text_filters`; E removes a text that a
    document with a smaller id holds too, in any language.  Returns 600 rows per
    ``part`` (a language), by ``filter_order`` and ``step``: documents ``kept`` after the
    step and ``removed`` by it; ``redundant`` ones, which fail its filter but were gone
    before; ``unique_fails``, which fail no other filter; removed documents labelled as
    good or toxic (``good_lost``, ``toxic_lost``); and ``shapley``, what the step's filter
    removes in all orders together.

    A null text counts as empty, and documents without a language are the part with an
    empty name.  Exactly one row of each text passes E, also where rows repeat an id or
    have none, which counts as the largest.  Of repeated labels one that says good or
    toxic counts.  An empty table gives an empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    masks = F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("masks")  # at most 32
    counts = ", ".join(f"{name} long" for name in (*_COUNTS, "good_lost", "toxic_lost", "shapley"))
    by_part = count_masks(docs, labels).groupBy("part").agg(masks)
    return by_part.mapInPandas(_audit, f"part string, filter_order string, step int, {counts}")
