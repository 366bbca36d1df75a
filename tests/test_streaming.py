from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.operators import scores
from spendlens.plans import incremental


def _rows(df):
    return sorted((tuple(None if v != v else v for v in r) for r in df.collect()), key=str)


def _close_tables(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


def _split(spark, df, folder, pieces, seed):
    part = F.pmod(F.xxhash64("app_id", "transaction_number", F.lit(seed)), F.lit(pieces))
    for i in range(pieces):
        df.filter(part == i).coalesce(1).write.mode("append").parquet(folder)


def _score_files(spark, df, folder, part):
    df.filter(F.pmod(F.xxhash64("app_id", "model"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(folder)


def test_delivery_merge_rejects_conflicts_and_replaces(spark, tmp_path):
    root = str(tmp_path / "scores")
    schema = "app_id long, model string, score double"
    d1, d2, d3 = (str(tmp_path / f"d{i}.parquet") for i in (1, 2, 3))
    spark.createDataFrame([(1, "m", 0.1), (2, "m", 0.2), (2, "m", 0.2)], schema).write.parquet(d1)
    spark.createDataFrame([(1, "m", None), (3, "m", 0.3)], schema).write.parquet(d2)
    spark.createDataFrame([(3, "m", 0.9), (3, "m", 0.8)], schema).write.parquet(d3)
    out = incremental.merge_score_deliveries(spark, [d1, d2, d3], root)
    assert sorted((r.app_id, r.score) for r in out.collect()) == [(1, None), (2, 0.2), (3, 0.3)]
    again = incremental.merge_score_deliveries(spark, [d1, d2, d3], root)
    assert sorted((r.app_id, r.score) for r in again.collect()) == [(1, None), (2, 0.2), (3, 0.3)]
