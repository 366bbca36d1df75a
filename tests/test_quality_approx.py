from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators import quality
from spendlens.plans import ingest

from .oracle import assert_same, duck, sql_text

SQL_CASES = [
    ("ingest_transactions", "operators/ingest_transactions.sql", ["app_id", "transaction_number"]),
    ("ingest_applications", "operators/ingest_applications.sql", ["app_id"]),
    ("transaction_quality_report", "operators/transaction_quality_report.sql", ["app_id"]),
    ("approx_mcc_heavy_hitters", "operators/approx_mcc_heavy_hitters.sql", ["mcc"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_quality_jobs_match_sql(spark, odd, name, sql, keys):
    expected = duck(odd, sql_text(sql))
    assert_same(getattr(jobs, name)(spark, odd), expected, keys=keys)


def test_ingest_quarantines_bad_rows_and_conflicts(spark, tmp_path):
    # Made-up rows: one valid, one exact repeat, a conflicting pair and an out-of-range code.
    cols = "app_id long, transaction_number long, " + ", ".join(
        f"{c} int" for c in ["currency", "operation_kind", "card_type", "operation_type", "operation_type_group", "ecommerce_flag",
                             "payment_system", "income_flag", "mcc", "country", "city", "mcc_category", "day_of_week", "hour", "weekofyear"]
    ) + ", amnt double, days_before int, hour_diff int"
    base = [1] * 15
    rows = [
        (1, 1, *base, 0.1, 3, -1),
        (1, 1, *base, 0.1, 3, -1),
        (1, 2, *base, 0.2, 3, 4),
        (1, 2, *base, 0.3, 3, 4),
        (2, 1, *([1] * 8 + [500] + [1] * 6), float("nan"), 3, -1),
    ]
    src = str(tmp_path / "tx.parquet")
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(src)
    sizes = spark.createDataFrame([(c, 200 if c != "mcc" else 108) for c in
                                   ["currency", "operation_kind", "card_type", "operation_type", "operation_type_group", "ecommerce_flag",
                                    "payment_system", "income_flag", "mcc", "country", "city", "mcc_category", "day_of_week", "hour", "weekofyear"]],
                                  "feature string, cardinality int")
    result = ingest.ingest_transactions(spark, [src], sizes, str(tmp_path / "out"))
    assert [(r.app_id, r.transaction_number) for r in result.clean.collect()] == [(1, 1)]
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["conflicting rows", "conflicting rows", "mcc outside 0..108"]
    report = result.report.first()
    assert (report.rows_read, report.repeats_removed, report.rows_quarantined) == (5, 1, 3)


def test_ingest_rejects_wrong_schema(spark, tmp_path):
    src = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, 2)], "app_id int, transaction_number int").write.parquet(src)
    with pytest.raises(ValueError, match="schema"):
        ingest.ingest_transactions(spark, [src], spark.createDataFrame([], "feature string, cardinality int"), str(tmp_path / "o"))


def test_conflicting_applications_fail(spark, tmp_path):
    src = str(tmp_path / "apps.parquet")
    spark.createDataFrame([(1, 0, 1), (1, 2, 1), (2, 9, 0)], "app_id long, product int, flag int").write.parquet(src)
    with pytest.raises(Exception, match="conflicting application rows for app_id 1"):
        ingest.ingest_applications(spark, [src], str(tmp_path / "out"))


def _sorted_values(spark, folder):
    tx = spark.read.parquet(f"{folder}/transactions.parquet")
    rows = tx.select("app_id", F.nanvl("amnt", F.lit(None).cast("double")).alias("a")).filter(F.col("a").isNotNull()).collect()
    by = {}
    for r in rows:
        by.setdefault(r.app_id, []).append(r.a)
    return {k: sorted(v) for k, v in by.items()}


def test_approx_median_within_rank_error(spark, medium):
    values = _sorted_values(spark, medium)
    for r in jobs.approx_amount_median(spark, medium).collect():
        vals = values[r.app_id]
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        assert any(abs(p - 0.5 * n) <= tol for p in positions)


def test_approx_distinct_within_error(spark, medium):
    exact = {r.app_id: r for r in jobs.category_distinct_counts(spark, medium).collect()}
    cells = bad = 0
    for r in jobs.approx_distinct_categories(spark, medium).collect():
        for c in ["card_type", "mcc", "mcc_category", "hour", "weekofyear"]:
            e, a = exact[r.app_id][f"{c}_nunique"], r[f"{c}_nunique"]
            cells += 1
            assert (a == 0) == (e == 0)
            assert abs(a - e) <= max(1, math.ceil(0.15 * e))
            bad += abs(a - e) > max(1, math.ceil(0.05 * e))
    assert bad <= 0.05 * cells


def test_approx_quantiles_within_rank_error(spark, medium):
    ms = spark.read.parquet(f"{medium}/model_scores.parquet").distinct().filter(F.col("score").isNotNull()).collect()
    by = {}
    for r in ms:
        by.setdefault(r.model, []).append(r.score)
    for r in jobs.approx_score_quantiles(spark, medium).collect():
        vals = sorted(by[r.model])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.001 * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(p - r.q * n) <= tol for p in positions), (r, positions[:3])


def test_approx_sequence_length_quantiles(spark, medium):
    sizes = sorted(r["count"] for r in spark.read.parquet(f"{medium}/transactions.parquet").groupBy("app_id").count().collect())
    for r in jobs.approx_sequence_length_quantiles(spark, medium).collect():
        a = len(sizes)
        assert r.apps == a
        positions = [i + 1 for i, v in enumerate(sizes) if v == r.value]
        assert any(abs(p - r.q * a) <= max(1, 0.001 * a) for p in positions)


def test_approx_auc_close_to_exact(spark, medium):
    exact = {r.model: r for r in jobs.roc_auc_by_model(spark, medium).collect()}
    for r in jobs.approx_roc_auc(spark, medium).collect():
        e = exact[r.model]
        assert (r.n, r.positives) == (e.n, e.positives)
        assert abs(r.auc - e.auc) <= 0.01


def test_approx_rank_blend_close_to_exact(spark, medium):
    exact = {r.app_id: r.flag for r in jobs.rank_blend(spark, medium).collect()}
    got = {r.app_id: r.flag for r in jobs.approx_rank_blend(spark, medium).collect()}
    assert got.keys() == exact.keys()
    n = len(exact)
    for k, v in exact.items():
        if v is None:
            assert got[k] is None
        else:
            assert abs(got[k] - v) <= 0.001 * n + 1e-9


def test_validation_moves_rows_once(spark, small):
    sizes = quality.collect_cardinalities(spark.read.parquet(f"{small}/embedding_sizes.parquet"))
    checked = quality.check_deliveries(spark.read.parquet(f"{small}/transactions.parquet"), sizes)
    assert checked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
