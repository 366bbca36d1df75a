from __future__ import annotations

import re

import pandas
import pytest

from spendlens import jobs
from spendlens.operators import features
from spendlens.schema import SEQUENCE_CHANNELS

from .oracle import assert_same, duck, sql_text


@pytest.mark.parametrize("which", ["small", "odd"])
def test_amount_profile_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = duck(folder, sql_text("operators/amount_profile.sql"))
    assert_same(jobs.amount_profile(spark, folder), expected, keys=["app_id"])


def test_amount_profile_legacy_labels_matches_sql(spark, odd):
    expected = duck(odd, sql_text("operators/amount_profile_legacy_labels.sql"))
    assert_same(jobs.amount_profile_legacy_labels(spark, odd), expected, keys=["app_id"])


def _golden(spark):
    rows = [(1, 1, 0.0, 9), (1, 2, 0.2, 2), (1, 3, 0.4, 9), (1, 4, 0.6, 2), (2, 1, 0.5, 5), (3, 1, 0.1, 2), (3, 2, 0.3, 2)]
    return spark.createDataFrame(rows, "app_id long, transaction_number long, amnt double, mcc int")


def test_amount_profile_golden(spark):
    got = {r.app_id: r for r in features.amount_profile(_golden(spark)).collect()}
    assert got[1].amnt_count == 4 and got[1].amnt_median == pytest.approx(0.3)
    assert got[1].amnt_std == pytest.approx(0.258199, abs=1e-6)
    assert got[1].amnt_zero_count == 1 and got[1].amnt_zero_share == pytest.approx(0.25)
    assert got[2].amnt_std is None and got[2].amnt_zero_count == 0
    assert got[3].amnt_median == pytest.approx(0.2)
    legacy = {r.app_id: r for r in features.amount_profile(_golden(spark), legacy_labels=True).collect()}
    assert legacy[1].amnt_zero_count == pytest.approx(0.3)
    assert legacy[1].amnt_median == pytest.approx(0.258199, abs=1e-6)
    assert legacy[1].amnt_std == 1
    assert legacy[1].amnt_zero_share == pytest.approx(0.075)
    assert legacy[2].amnt_std is None


def test_median_splits_by_value_range(spark):
    # One hot group with many values and small groups: medians must not depend on the range count.
    rows = [(0, float(i)) for i in range(1001)] + [(g, float(g * 3 + k)) for g in range(1, 40) for k in range(4)]
    df = spark.createDataFrame(rows, "app_id long, amnt double")
    from spendlens.operators.positions import group_medians

    counts = df.groupBy("app_id", "amnt").count().withColumnRenamed("count", "cnt")
    for ranges in (1, 3, 17):
        got = {r.app_id: (r.median_lo, r.median_hi) for r in group_medians(counts, ["app_id"], "amnt", ranges=ranges).collect()}
        assert got[0] == (500.0, 500.0)
        assert got[5] == (16.0, 17.0)


SQL_CASES = [
    ("time_gap_profile", "operators/time_gap_profile.sql", ["app_id"]),
    ("category_distinct_counts", "operators/category_distinct_counts.sql", ["app_id"]),
    ("category_mode", "operators/category_mode.sql", ["app_id", "feature"]),
    ("pivot_amount_by_category", "operators/pivot_amount_by_category.sql", ["app_id", "value"]),
    ("pivot_amount_all_categories", "operators/pivot_amount_all_categories.sql", ["app_id", "feature", "value"]),
    ("category_value_catalog", "operators/category_value_catalog.sql", ["feature", "value"]),
    ("zero_amount_features", "operators/zero_amount_features.sql", ["app_id"]),
    ("spending_profile_with_favourite_mcc", "operators/spending_profile_with_favourite_mcc.sql", ["app_id"]),
    ("product_label_rates", "operators/product_label_rates.sql", ["product"]),
    ("label_rate_by_favourite_mcc", "operators/label_rate_by_favourite_mcc.sql", ["mcc_most_pop"]),
    ("select_allowlisted_features", "plans/select_allowlisted_features.sql", ["position"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_feature_jobs_match_sql(spark, odd, name, sql, keys):
    expected = duck(odd, sql_text(sql))
    assert_same(getattr(jobs, name)(spark, odd), expected, keys=keys)


def test_mode_golden(spark):
    modes = {r.app_id: r for r in features.category_mode(_golden(spark), ["mcc"]).collect()}
    assert (modes[1].most_pop, modes[1].most_pop_share) == (2, 0.5)
    assert (modes[2].most_pop, modes[2].most_pop_share) == (5, 1.0)
    assert (modes[3].most_pop, modes[3].most_pop_share) == (2, 1.0)


def test_pivot_golden(spark):
    cells = {(r.app_id, r.value): (r.mean_amnt, r.count_amnt) for r in features.amount_pivot(_golden(spark), ["mcc"]).collect()}
    assert cells[(1, 2)] == (pytest.approx(0.4), 2)
    assert cells[(1, 9)] == (pytest.approx(0.2), 2)
    assert cells[(2, 5)] == (pytest.approx(0.5), 1)
    assert (1, 5) not in cells


def test_model_input_table_marks_categorical(spark, small):
    table = jobs.model_input_table(spark, small, "cols_9")
    meta = {f.name: f.metadata.get("categorical") for f in table.schema.fields}
    assert meta["product"] is True and meta["amnt_count"] is False
    assert table.count() > 0


def _made_up(spark):
    """Made-up transactions: application k has about 2^k rows, some values are missing."""
    codes = {c: f"if(hash(id, {i}) % 9 = 0, NULL, pmod(hash(id, {i}), 12))" for i, c in enumerate(SEQUENCE_CHANNELS[:15])}
    dense = {"amnt": "if(id % 11 = 0, double('NaN'), pmod(hash(id), 50) / 100D)", "days_before": "pmod(hash(id, 1), 90)", "hour_diff": "nullif(pmod(hash(id, 2), 40), 3)"}
    columns = [f"cast({e} as {'double' if c == 'amnt' else 'int'}) as {c}" for c, e in (codes | dense).items()]
    return spark.range(1, 1000).selectExpr("cast(floor(log2(id)) as long) as app_id", "id as transaction_number", *columns)
