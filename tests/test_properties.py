from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators import features, scores
from spendlens.operators.positions import averaged_rank, value_positions, with_value_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=60),
    ranges=st.integers(1, 9),
)
def test_positions_match_brute_force(spark, rows, ranges):
    df = spark.createDataFrame(rows, "g long, v long")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    got = {(r.g, r.v): r.rk for r in value_positions(counts, ["g"], "v", ranges=ranges).select("g", "v", averaged_rank().alias("rk")).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"])
    frame["rk"] = frame.groupby("g")["v"].rank(method="average")
    expected = {(int(g), int(v)): float(rk) for g, v, rk in frame.drop_duplicates(["g", "v"]).itertuples(index=False)}
    assert got == pytest.approx(expected)


def test_hot_group_is_split_across_ranges(spark):
    # One hot group with many distinct values next to many small groups.
    hot = [(0, float(i)) for i in range(4000)]
    small = [(g, float(g % 50)) for g in range(1, 800)]
    counts = spark.createDataFrame(hot + small, "g long, v double").withColumn("cnt", F.lit(1))
    sizes = with_value_range(counts, "v", ranges=16).groupBy("g", "_value_range").count().collect()
    largest_hot_piece = max(r["count"] for r in sizes if r.g == 0)
    assert largest_hot_piece <= 4000 / 16 * 2


def test_profile_ignores_row_order_and_partitioning(spark, odd):
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    a = {r.app_id: r for r in features.amount_profile(tx).collect()}
    b = {r.app_id: r for r in features.amount_profile(tx.repartition(7, "amnt").sortWithinPartitions(F.rand(3))).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for col in ("amnt_count", "amnt_median", "amnt_min", "amnt_max", "amnt_zero_count"):
            assert a[k][col] == b[k][col]
        for col in ("amnt_mean", "amnt_std", "amnt_rub_mean"):
            assert (a[k][col] is None and b[k][col] is None) or a[k][col] == pytest.approx(b[k][col], rel=1e-12)


def test_ranks_sum_and_softmax_sums(spark, medium):
    ranks = jobs.average_rank_scores(spark, medium).filter(F.col("score").isNotNull())
    for r in ranks.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("score_rank").alias("s")).collect():
        assert r.s == pytest.approx(r.n * (r.n + 1) / 2)
    soft = jobs.model_score_softmax(spark, medium)
    for r in soft.groupBy("model").agg(F.sum("softmax").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    blend = jobs.rank_blend(spark, medium)
    n = blend.count()
    for c in ("boost_rank", "nn_1_rank", "nn_2_rank", "nn_3_rank"):
        total, filled = blend.agg(F.sum(c), F.count(c)).first()
        if filled == n:
            assert total == pytest.approx(n * (n + 1) / 2)


def test_monotone_change_keeps_blend(spark, medium):
    ms = spark.read.parquet(f"{medium}/model_scores.parquet")
    base = {r.app_id: r.flag for r in scores.rank_blend(ms).collect()}
    stretched = ms.withColumn("score", F.when(F.col("model") == "nn_mod2", F.col("score") * 3 + 1).otherwise(F.col("score")))
    other = {r.app_id: r.flag for r in scores.rank_blend(stretched).collect()}
    assert base == pytest.approx(other)


def test_pivot_counts_add_up(spark, medium):
    tx = spark.read.parquet(f"{medium}/transactions.parquet")
    cells = features.amount_pivot(tx, ["mcc"]).groupBy("app_id").agg(F.sum("count_amnt").alias("c"))
    direct = tx.filter(F.col("mcc").isNotNull() & F.col("amnt").isNotNull() & ~F.isnan("amnt")).groupBy("app_id").count()
    assert dict(cells.collect()) == {r.app_id: r["count"] for r in direct.collect()}


def test_padding_keeps_prefix(spark, small):
    prepared = {r.app_id: r for r in jobs._prepared(spark, small).collect()}
    raw = jobs.last_n_transactions(spark, small).groupBy("app_id").count().collect()
    for r in raw:
        p = prepared.get(r.app_id)
        if p is None:
            continue
        assert p.sequence_length == r["count"]
        for channel in p.sequences:
            assert len(channel) == p.bucket_len
            assert all(v == 0 for v in channel[p.sequence_length:])


def test_global_rank_plan_has_no_single_partition(spark, medium):
    ms = spark.read.parquet(f"{medium}/model_scores.parquet")
    for df in (scores.rank_blend(ms), scores.average_rank_scores(ms)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_scan_reads_only_needed_columns(spark, medium):
    tx = spark.read.parquet(f"{medium}/transactions.parquet")
    plan = _plan(features.amount_profile(tx))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("ReadSchema: struct<app_id:bigint,amnt:double>" in line for line in schemas)


def test_copies_get_consecutive_positions(spark):
    rows = [(1, 5), (1, 5), (1, 2), (1, 9), (2, 1), (2, 1), (2, 1)]
    df = spark.createDataFrame(rows, "app_id long, transaction_number long")
    from spendlens.operators.sequences import order_transactions

    got = sorted((r.app_id, r.transaction_number, r.position, r.from_end) for r in order_transactions(df).collect())
    assert got == [(1, 2, 1, 4), (1, 5, 2, 3), (1, 5, 3, 2), (1, 9, 4, 1), (2, 1, 1, 3), (2, 1, 2, 2), (2, 1, 3, 1)]
    assert Counter(r[0] for r in got) == Counter({1: 4, 2: 3})
