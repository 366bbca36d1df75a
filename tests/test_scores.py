from __future__ import annotations

import pytest

from spendlens import jobs
from spendlens.operators import scores

from .oracle import assert_same, duck, sql_text

SQL_CASES = [
    ("average_rank_scores", "operators/average_rank_scores.sql", ["app_id", "model"]),
    ("roc_auc_by_model", "operators/roc_auc_by_model.sql", ["model"]),
    ("log_loss_by_model", "operators/log_loss_by_model.sql", ["model"]),
    ("score_summary_by_product", "operators/score_summary_by_product.sql", ["model", "product"]),
    ("score_coverage_audit", "operators/score_coverage_audit.sql", ["model"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_score_jobs_match_sql(spark, odd, name, sql, keys):
    expected = duck(odd, sql_text(sql))
    assert_same(getattr(jobs, name)(spark, odd), expected, keys=keys)


def test_averaged_rank_golden(spark):
    df = spark.createDataFrame(
        [(1, "m", 10.0), (2, "m", 20.0), (3, "m", 20.0), (4, "m", 30.0), (5, "m", None)], "app_id long, model string, score double"
    )
    got = {r.app_id: r.score_rank for r in scores.average_rank_scores(df).collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_conflicting_scores_fail(spark):
    df = spark.createDataFrame([(1, "m", 0.1), (1, "m", 0.2)], "app_id long, model string, score double")
    with pytest.raises(Exception, match="conflicting scores"):
        scores.unique_scores(df).collect()


def test_auc_golden(spark):
    scored = spark.createDataFrame(
        [("m", 0.1, 0), ("m", 0.4, 0), ("m", 0.4, 1), ("m", 0.8, 1)], "model string, score double, flag int"
    )
    assert scores.roc_auc(scored).first().auc == pytest.approx(0.875)


def test_log_loss_golden(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("nn_a", 0.0, 1), ("nn_a", 2.0, 0), ("nn_a", -800.0, 1)], "model string, score double, flag int")
    got = [r.l for r in df.select(scores.row_log_loss().alias("l")).collect()]
    assert got == [pytest.approx(0.693147, abs=1e-6), pytest.approx(2.126928, abs=1e-6), pytest.approx(800.0)]
    assert df.select(F.lit(1)).count() == 3


def test_rank_blend_golden(spark):
    rows = []
    boosted = [0.25, 0.25, 0.75]
    nn = {"nn_mod1": [-1, 0, 1], "nn_mod2": [2, 1, 0], "nn_mod3": [0, 0, 0]}
    for i in range(3):
        for m in ("sol_9", "sol_10", "sol_12", "sol_13"):
            rows.append((i, m, boosted[i]))
        for m, vals in nn.items():
            rows.append((i, m, float(vals[i])))
    df = spark.createDataFrame(rows, "app_id long, model string, score double")
    got = {r.app_id: r.flag for r in scores.rank_blend(df).collect()}
    assert got == {0: pytest.approx(1.875), 1: pytest.approx(1.875), 2: pytest.approx(2.25)}


def test_ranks_do_not_depend_on_range_count(spark, medium):
    from spendlens.operators.positions import averaged_rank, value_positions
    from pyspark.sql import functions as F

    ms = scores.unique_scores(spark.read.parquet(f"{medium}/model_scores.parquet"))
    counts = ms.filter(F.col("score").isNotNull()).groupBy("model", "score").agg(F.count(F.lit(1)).alias("cnt"))
    base = None
    for ranges in (1, 5, 64):
        got = sorted(
            (r.model, r.score, r.rk) for r in value_positions(counts, ["model"], "score", ranges=ranges).select("model", "score", averaged_rank().alias("rk")).collect()
        )
        if base is None:
            base = got
        assert got == base
