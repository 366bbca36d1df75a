"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labelled toxic documents are the positive examples; all others count as
unlabelled, a share ``prior`` of them toxic.  The classifier minimises the
non-negative risk estimate for positive and unlabelled data: what unlabelled
documents lose as clean ones is reduced by what their toxic share must
contribute, but never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.expressions import broadcast_if_small
from spendlens.llm.words import mix, word_hashes, word_starts
from spendlens.session import checkpointed, ship_package

BUCKETS = 1 << 18
#: The classifier's weights are fitted on at most so many documents of either kind, by default.
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 8_000
FEATURES = 128
_SLICE = 500
_LARGEST = 3.0


def _found(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word beginning, and the words of each text."""
    words, bounds = word_hashes(texts, letters_only=True)
    sizes = np.diff(bounds)
    kinds = [words, *word_starts(texts, (3, 4, 5))]
    buckets = [(mix(h + np.uint64(k)) % np.uint64(BUCKETS)).astype(np.int64) for k, h in enumerate(kinds)]
    return np.tile(np.repeat(np.arange(len(texts)), sizes), len(kinds)), np.concatenate(buckets), sizes


def _values(texts: pa.Array, column_of: np.ndarray) -> np.ndarray:
    """How densely each chosen feature occurs in each text."""
    k = int(column_of.max()) + 1
    parts = []
    for at in range(0, len(texts), _SLICE):
        part = texts.slice(at, _SLICE)
        owner, buckets, sizes = _found(part)
        column = column_of[buckets]
        hits = column >= 0
        counts = np.bincount(owner[hits] * k + column[hits], minlength=len(part) * k).reshape(len(part), k)
        parts.append(np.minimum(_LARGEST, 8 * counts / np.sqrt(np.maximum(sizes, 1))[:, None]))
    return np.concatenate(parts) if parts else np.empty((0, k))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-3, steps: int = 300, rate: float = 0.05
) -> np.ndarray:
    """Weights of a logistic classifier, the constant last, under the non-negative risk.

    While the corrected loss of the clean part is below zero the step goes against
    its gradient, which undoes over-fitting instead of adding to it.
    """
    rows = np.vstack([positive, unlabelled])
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    n, m = len(positive), len(unlabelled)
    weights, mean, spread = np.zeros(rows.shape[1]), 0.0, 0.0
    decays = np.append(np.full(rows.shape[1] - 1, decay), 0.0)
    for step in range(1, steps + 1):
        z = np.clip(rows @ weights, -30, 30)
        chance, as_clean = 1 / (1 + np.exp(-z)), np.logaddexp(0, z)
        clean_part = np.concatenate([-prior * chance[:n] / n, chance[n:] / m])
        if as_clean[n:].mean() - prior * as_clean[:n].mean() >= 0:
            slope = clean_part + np.concatenate([prior * (chance[:n] - 1) / n, np.zeros(m)])
        else:
            slope = -clean_part
        gradient = rows.T @ slope + decays * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    """``column_of`` numbers the chosen buckets, -1 for all others."""

    column_of: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        z = _values(texts, self.column_of) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _bucket_counts(wanted: np.ndarray):
    """Counts documents with each of the ``wanted`` buckets, positive and unlabelled ones
    apart; bucket ``BUCKETS`` counts all documents."""
    chosen = np.append(np.isin(np.arange(BUCKETS), wanted), True)

    def count(batches):
        totals = np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            totals[:, BUCKETS] += toxic.sum(), (1 - toxic).sum()
            for at in range(0, batch.num_rows, _SLICE):
                owner, buckets, _ = _found(batch.column(1).slice(at, _SLICE))
                seen = np.unique(owner * BUCKETS + buckets)
                np.add.at(totals, (1 - toxic[at + seen // BUCKETS], seen % BUCKETS), 1)
        some = np.flatnonzero(chosen & (totals.sum(axis=0) > 0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[0, some]), pa.array(totals[1, some])], ["bucket", "p", "u"])

    return count


def choose_features(docs: DataFrame, toxic_ids: DataFrame, features: int = FEATURES) -> list[int]:
    """The word buckets whose document frequencies speak most for toxic documents.

    Words and word beginnings are counted in all of ``docs``, so a word may be rare; only
    those that a single toxic document holds are left out.
    """
    ship_package(docs.sparkSession)
    flags = broadcast_if_small(toxic_ids.select(F.col("doc_id").alias("_toxic_id")).distinct(), 2_000_000)
    rows = docs.select("doc_id", "text").join(flags, F.col("doc_id") == F.col("_toxic_id"), "left")
    found = rows.select(F.col("_toxic_id").isNotNull().cast("int").alias("toxic"), F.col("text").cast("string").alias("text"))

    def counted(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
        counts = rows.mapInArrow(_bucket_counts(wanted), "bucket long, p long, u long")
        return counts.groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))

    # Toxic documents are few; what they don't hold needn't be shuffled for the others.
    held = counted(found.filter("toxic = 1"), np.arange(BUCKETS)).filter(f"p > 1 and bucket < {BUCKETS}")
    wanted = np.array([r["bucket"] for r in held.select("bucket").collect()], dtype=np.int64)  # at most BUCKETS
    counts = checkpointed(counted(found, wanted))
    sizes = counts.filter(F.col("bucket") == BUCKETS).first()
    if sizes is None:
        return []
    p, u = (F.col("p") + 0.5) / (sizes["p"] + 1), (F.col("u") + 0.5) / (sizes["u"] + 1)
    gain = p * F.log(p / u) + (1 - p) * F.log((1 - p) / (1 - u))
    best = counts.filter((F.col("bucket") < BUCKETS) & (p > u)).orderBy(gain.desc(), "bucket").limit(features)
    return [r["bucket"] for r in best.collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED
) -> ToxicityModel | None:
    """Fits the classifier's weights on at most ``max_positive`` confirmed toxic documents
    and ``max_unlabelled`` others, chosen by a hash of their ids.

    Held-out documents (:func:`is_held_out`) take no part.  Its features are chosen by
    counts over all others (:func:`choose_features`).  The prior is the toxic share of the
    labels.  Without toxic or without other documents there is no model.
    """
    ship_package(docs.sparkSession)
    usable = ~is_held_out(F.col("doc_id"))
    known = labels.filter(usable & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    learning = docs.filter(usable & F.col("doc_id").isNotNull())
    ids = learning.select("doc_id")
    drawn = F.xxhash64(F.lit(11), "doc_id")
    positive = ids.join(known.filter("toxic = 1"), "doc_id", "left_semi").orderBy(drawn, "doc_id").limit(max_positive)
    others = ids.orderBy(drawn, "doc_id").limit(max_unlabelled)
    chosen = positive.withColumn("toxic", F.lit(1)).unionByName(others.withColumn("toxic", F.lit(0)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").cache()
    try:
        if sample.select("toxic").distinct().count() < 2:
            return None
        best = choose_features(learning, known.filter("toxic = 1"))
        if not best:
            return None
        column_of = np.full(BUCKETS, -1, dtype=np.int16)
        column_of[best] = np.arange(len(best))

        def values(batches):
            for batch in batches:
                rows = _values(batch.column(1), column_of)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["toxic", "x"])

        rows = sample.mapInArrow(values, "toxic int, x array<double>").collect()
    finally:
        sample.unpersist()
    positive_rows = np.array(sorted(r["x"] for r in rows if r["toxic"] == 1))
    other_rows = np.array(sorted(r["x"] for r in rows if r["toxic"] == 0))
    return ToxicityModel(column_of, fit_positive_unlabelled(positive_rows, other_rows, min(float(prior), 0.99)))


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Chance from 0 to 1 that a text is toxic.

    A null text scores as an empty one; without a model every text scores 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score`` and ``predicted`` (1 from a score of 0.5) of every document.

    Every row gets a score, also repeated ones and those without an id; other
    columns are ignored.  An empty table gives an empty result.
    """
    scored = docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(fit_toxicity(docs, labels), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.filter(toxicity_score(fit_toxicity(docs, labels), F.col("text")) < 0.5)
