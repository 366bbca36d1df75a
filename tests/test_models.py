from __future__ import annotations

import numpy as np
import pytest

from spendlens import jobs
from spendlens.operators import scores


def _newton(x, y, l2):
    """Exact minimiser of mean log-loss + l2 * |w[1:]|^2 by Newton steps, written for the test."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    pen = np.full(x.shape[1], 2 * l2)
    pen[0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (p - y) / len(y) + pen * w
        h = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(pen)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_boosted_scores_cover_listed_apps_and_rank_holdout(spark, data_root):
    medium = f"{data_root}/sf0.1"
    out = jobs.score_boosted_models(spark, medium)
    tx_apps = {r.app_id for r in spark.read.parquet(f"{medium}/transactions.parquet").select("app_id").distinct().collect()}
    apps = {r.app_id: r.flag for r in spark.read.parquet(f"{medium}/applications.parquet").distinct().collect()}
    expected = {a for a in apps if a in tx_apps}
    rows = out.collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, {})[r.app_id] = r.score
        assert 0.0 <= r.score <= 1.0
    assert sorted(by_model) == ["sol_10", "sol_12", "sol_13", "sol_9"]
    for m, s in by_model.items():
        assert set(s) == expected
    holdout = spark.createDataFrame(
        [(a, m, s) for m, d in by_model.items() for a, s in d.items() if a % 5 == 0], "app_id long, model string, score double"
    )
    labels = spark.read.parquet(f"{medium}/applications.parquet")
    for r in scores.roc_auc_by_model(holdout, labels).collect():
        if r.positives >= 20:
            assert r.auc >= 0.6


def test_holdout_auc_of_the_sequence_classifier(spark, data_root):
    rows = jobs.sequence_classifier_holdout_auc(spark, f"{data_root}/sf0.1").orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, 11))
    assert rows[0].positives >= 50 and rows[-1].auc >= 0.55


def test_sequence_classifier_loss_falls(spark, medium):
    history = jobs.train_sequence_classifier(spark, medium, epochs=3).orderBy("epoch").collect()
    assert [h.epoch for h in history] == [1, 2, 3]
    assert history[0].rows > 0 and all(h.rows == history[0].rows for h in history)
    assert history[-1].loss < history[0].loss


def test_score_applications_end_to_end(spark, small):
    final = jobs.score_applications(spark, small)
    rows = final.collect()
    prepared = {r.app_id for r in jobs._prepared(spark, small).collect()}
    assert {r.app_id for r in rows} == prepared
    n = len(rows)
    assert all(1.0 <= r.flag <= n for r in rows)
