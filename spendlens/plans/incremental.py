"""Stored tables kept current as inputs arrive: the amount profile and model scores.

Both keep a :class:`~spendlens.sources.versioned.VersionedTable`: every run
reads only inputs not yet recorded in the latest commit, and publishes the new
table together with the names of the inputs it includes in one atomic commit.
A run that stops midway publishes nothing, so running it again gives the same
table as one clean run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import features
from spendlens.plans.feature_table import LONGEST_TOGETHER, by_length
from spendlens.schema import MODEL_SCORE_SCHEMA, TRANSACTION_SCHEMA
from spendlens.sources.parts import list_files
from spendlens.sources.tables import read_files
from spendlens.sources.versioned import VersionedTable

KEY = "app_id"
REJECTED = "rejected:"


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Parquet files of a delivery folder in name order (hidden files skipped)."""
    return [p for p in list_files(spark, folder) if p.endswith(".parquet") and not p.rsplit("/", 1)[-1].startswith(("_", "."))]


def amount_parts(store: VersionedTable, new_rows: DataFrame, longest: int = LONGEST_TOGETHER) -> dict[str, DataFrame | str]:
    """The amount state and profile of ``store`` with new transaction rows merged in, to be committed.

    Only applications touched by the new rows are recomputed; the others keep
    their stored row.  The state is ``(app_id, amnt, cnt)``, from which every
    profile column, the exact median included, follows without the raw rows.
    Applications with more than ``longest`` transactions are computed apart (see
    :func:`~spendlens.plans.feature_table.by_length`), with the same result.
    """
    old_state, old_profile = store.read("state"), store.read("profile")
    merged = features.amount_counts(new_rows) if old_state is None else features.merge_amount_counts(old_state, new_rows)
    state_path, state = store.stage("state", merged)
    touched = new_rows.select(KEY).distinct()
    recomputed = [
        features.amount_profile_from_counts(rows if old_state is None else rows.join(touched, KEY, "left_semi"), together)
        for rows, together in by_length(state, longest, F.sum("cnt"))
    ]
    kept = [] if old_profile is None else [old_profile.join(touched, KEY, "left_anti")]
    return {"state": state_path, "profile": reduce(DataFrame.unionByName, kept + recomputed)}


def update_amount_profile(spark: SparkSession, incoming: str, store_root: str) -> DataFrame:
    """Processes the transaction files of ``incoming`` not yet in the store and
    returns the stored profile."""
    store = VersionedTable(spark, store_root)
    done = store.applied()
    pending = [p for p in data_files(spark, incoming) if p not in done]
    if pending:
        store.commit(amount_parts(store, read_files(spark, pending, TRANSACTION_SCHEMA, "transactions")), pending)
    current = store.read("profile")
    if current is None:
        raise ValueError(f"no transaction files in {incoming}")
    return current


def delivery_conflicts(delivery: DataFrame) -> int:
    """Keys of a delivery that carry two different scores (a NULL counts as a value)."""
    per_key = delivery.groupBy(KEY, "model").agg(
        F.count_distinct(F.coalesce(F.col("score").cast("string"), F.lit("null"))).alias("variants")
    )
    return per_key.filter(F.col("variants") > 1).count()


def merge_score_deliveries(spark: SparkSession, deliveries: Sequence[str], store_root: str) -> DataFrame:
    """Upserts score deliveries, applied in name order, into the stored table
    keyed by ``(app_id, model)``; a later delivery replaces an earlier score.

    A delivery with conflicting rows is rejected and changes nothing.  All
    pending deliveries are published in one commit that records them, so a
    restart applies none twice.
    """
    store = VersionedTable(spark, store_root)
    done = store.applied()
    pending = [d for d in sorted(deliveries) if d not in done and REJECTED + d not in done]
    if not pending:
        current = store.read("scores")
        return current if current is not None else spark.createDataFrame([], MODEL_SCORE_SCHEMA)
    accepted, record = [], []
    for i, path in enumerate(pending):
        rows = read_files(spark, [path], MODEL_SCORE_SCHEMA, "model scores").distinct()
        if delivery_conflicts(rows):
            record.append(REJECTED + path)
            continue
        accepted.append(rows.withColumn("_delivery", F.lit(i)))
        record.append(path)
    old = store.read("scores")
    if accepted:
        union = accepted[0]
        for a in accepted[1:]:
            union = union.unionByName(a)
        latest = union.groupBy(KEY, "model").agg(F.max_by("score", "_delivery").alias("score"))
        table = latest if old is None else old.join(latest.select(KEY, "model"), [KEY, "model"], "left_anti").unionByName(latest)
    else:
        table = old if old is not None else spark.createDataFrame([], MODEL_SCORE_SCHEMA)
    store.commit({"scores": table}, record)
    return store.read("scores")
