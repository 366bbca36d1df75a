"""Scores under a lasting name: a new run replaces the earlier one for every reader."""

from __future__ import annotations

import pytest

from spendlens import jobs

SCHEMA = "app_id long, model string, score double"


def _found(df):
    return {tuple(r) for r in df.collect()}


def test_publishing_deliveries_looks_back(spark, tmp_path):
    folder = str(tmp_path)
    rows = [(1, 1, "sol_9", 0.5), (1, 2, "sol_9", float("nan")), (1, 1, "nn_mod1", 1.0), (1, 2, "nn_mod1", None), (2, 2, "sol_9", 0.25), (2, 2, "sol_9", 0.25)]
    spark.createDataFrame(rows, "delivery_id long, app_id long, model string, score double").write.parquet(f"{folder}/score_deliveries.parquet")
    latest = {(2, "sol_9", 2, 0.25), (1, "nn_mod1", 1, 1.0), (2, "nn_mod1", 1, None)}
    assert _found(jobs.publish_model_scores(spark, folder)) == latest
    assert _found(jobs.publish_model_scores(spark, folder, after_run=1)) == {(1, "sol_9", 1, 0.5), (2, "sol_9", 1, None), (1, "nn_mod1", 1, 1.0), (2, "nn_mod1", 1, None)}
