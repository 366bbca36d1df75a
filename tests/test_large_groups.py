"""Hot applications, heavy ties and conflicting deliveries; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import quality, sequences
from spendlens.operators.scores import rank_blend


def test_latest_rows_of_one_application_over_many_partitions(spark):
    rows = spark.range(0, 5000, 1, 40).select((F.col("id") * 0 + F.pmod(F.col("id"), F.lit(1))).alias("app_id"), F.col("id").alias("transaction_number"))
    kept = sequences.last_n_transactions(rows, 30)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 4  # before and after each of the two shuffles
    assert sorted(r.transaction_number for r in kept.collect()) == list(range(4970, 5000))


def test_conflict_is_found_although_one_row_is_invalid(spark):
    rows = spark.createDataFrame([(1, 0, None), (1, 9, None), (2, 3, 1)], "app_id long, product int, flag int")
    with pytest.raises(Exception, match="conflicting application rows"):
        quality.unique_applications(quality.check_applications(rows)).collect()
