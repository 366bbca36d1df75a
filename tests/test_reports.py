"""Drift, bin edges, calibration, feature reports, supplied trees and CSV application lists."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens import jobs
from spendlens.operators import scores
from spendlens.sources.tables import read_applications_csv, read_table

SQL_CASES = [
    ("operators/fit_bin_edges", ["feature"]),
    ("operators/score_drift_by_delivery", ["delivery_id", "model"]),
    ("operators/transaction_drift_by_delivery", ["delivery_id", "feature"]),
    ("operators/approval_cutoffs", ["percentage"]),
    ("sources/publish_model_scores", ["app_id", "model"]),
]


def test_calibration_pools_what_falls(spark):
    scored = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 0.5), (6, 3.9), (7, None), (8, 9.0)], "app_id long, flag double")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (7, 1)], "app_id long, flag int")
    got = {r.app_id: r.probability for r in scores.calibrated(scored, labels).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 0.5, 4: 1.0, 5: 0.0, 6: 0.5, 7: None, 8: 1.0}
    assert {r.probability for r in scores.calibrated(scored, labels.limit(0)).collect()} == {None}
    assert {r.probability for r in scores.calibrated(scored, labels.limit(1)).collect()} == {0.0, None}


def test_calibrated_probabilities_sum_to_the_positives(spark, medium):
    labels = {r.app_id: r.flag for r in scores.labelled(read_table(spark, medium, "applications")).collect()}
    rows = [r for r in jobs.calibrate_final_scores(spark, medium).collect() if r.score is not None]
    rows.sort(key=lambda r: r.score)
    assert all(a.probability <= b.probability for a, b in zip(rows, rows[1:]))
    known = [r for r in rows if r.app_id in labels]
    assert sum(r.probability for r in known) == pytest.approx(sum(labels[r.app_id] for r in known))


def test_feature_means_by_product(spark, small):
    got = {(r["product"], r.column_name): r for r in jobs.feature_table_by_product(spark, small).collect()}
    apps = read_table(spark, small, "applications").select("app_id", "product").distinct()
    table = jobs.entity_feature_table(spark, small).join(apps, "app_id").toPandas()
    names = [c for c in table.columns if c not in ("app_id", "product")]
    assert set(got) == {(p, n) for p in table["product"].unique() for n in names}
    for p, part in table.groupby("product"):
        for n in names:
            r, values = got[p, n], part[n].astype(float)
            assert r.applications == len(part) and r.missing_share == pytest.approx(values.isna().mean())
            assert r.mean == pytest.approx(values.mean()) if values.notna().any() else r.mean is None


def test_supplied_models_score_each_application_once(spark, small):
    got = jobs.score_supplied_boosted_models(spark, small).toPandas()
    listed = read_table(spark, small, "applications").select("app_id").distinct()
    expected = listed.join(read_table(spark, small, "transactions").select("app_id").distinct(), "app_id").count()
    assert len(got) == 4 * expected and not got.duplicated(["app_id", "model"]).any()
    assert got.score.between(0, 1).all()


def test_application_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("app_id,product,flag\n1,2,0\n1,2,0\n2,3,\n")
    (tmp_path / "b.csv").write_text("flag,extra,product,app_id\n1,x,4,3\n")
    (tmp_path / "c.csv").write_text("product,app_id\n0,4\n")
    rows = sorted(tuple(r) for r in read_applications_csv(spark, str(tmp_path)).fillna(-1).collect())
    assert rows == [(1, 2, 0), (1, 2, 0), (2, 3, -1), (3, 4, 1), (4, 0, -1)]
    (tmp_path / "d.csv").write_text("app_id,flag\n5,1\n")
    with pytest.raises(ValueError, match="product"):
        read_applications_csv(spark, str(tmp_path))


def test_application_files_in_a_folder_with_spaces(spark, tmp_path):
    folder = tmp_path / "my apps 100%"
    folder.mkdir()
    (folder / "list 1.csv").write_text("app_id,product,flag\n7,2,1\n")
    assert [tuple(r) for r in read_applications_csv(spark, str(folder)).collect()] == [(7, 2, 1)]
