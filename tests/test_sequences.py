from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.functions.columns import digitize, pad_right
from spendlens.operators import sequences
from spendlens.schema import SEQUENCE_CHANNELS
from spendlens.session import shuffles_removed

from .oracle import assert_same, duck, sql_text

SQL_CASES = [
    ("bin_dense_features", "operators/bin_dense_features.sql", None),
    ("last_n_transactions", "operators/last_n_transactions.sql", None),
    ("order_transactions_by_app", "operators/order_transactions_by_app.sql", None),
    ("sequence_truncation_report", "operators/sequence_truncation_report.sql", ["app_id"]),
    ("sequence_bucket_summary", "operators/sequence_bucket_summary.sql", ["bucket_len"]),
    ("assign_batches", "operators/assign_batches.sql", ["app_id"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_sequence_jobs_match_sql(spark, odd, name, sql, keys):
    expected = duck(odd, sql_text(sql))
    assert_same(getattr(jobs, name)(spark, odd), expected, keys=keys)


def test_digitize_golden(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (2.0,), (4.0,), (9.0,), (float("nan"),), (None,)], "x double")
    got = [r.b for r in df.select(digitize("x", [1, 2, 4]).alias("b")).collect()]
    assert got == [0, 1, 1, 2, 3, 3, 3, 3]


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([([1, 2, 3],)], "a array<int>")
    assert df.select(pad_right("a", 2).alias("p")).first().p == [1, 2, 3]
    assert df.select(pad_right("a", 5).alias("p")).first().p == [1, 2, 3, 0, 0]


def test_last_n_golden_and_short_histories(spark):
    rows = [(1, 1, 9), (1, 2, 2), (1, 3, 9), (1, 4, 2), (2, 1, 5), (3, 1, 2), (3, 2, 2)]
    df = spark.createDataFrame(rows, "app_id long, transaction_number long, mcc int")
    kept = sorted((r.app_id, r.transaction_number) for r in sequences.last_n_transactions(df, 3).collect())
    assert kept == [(1, 2), (1, 3), (1, 4), (2, 1), (3, 1), (3, 2)]
    with pytest.raises(ValueError):
        sequences.last_n_transactions(df, 0)


def test_truncation_uses_group_limit(spark, small):
    tx = spark.read.parquet(f"{small}/transactions.parquet")
    plan = sequences.last_n_transactions(tx, 750)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_unmapped_length_fails(spark, small):
    tx = spark.read.parquet(f"{small}/transactions.parquet")
    apps = spark.read.parquet(f"{small}/applications.parquet")
    edges = spark.read.parquet(f"{small}/bin_edges.parquet")
    short = spark.read.parquet(f"{small}/length_buckets.parquet").filter(F.col("sequence_length") < 5)
    with pytest.raises(Exception, match="no padded length"):
        sequences.prepare_sequence_buckets(tx, apps, edges, short).collect()


def test_read_back_selected_lengths(spark, small, tmp_path):
    tx = spark.read.parquet(f"{small}/transactions.parquet")
    apps = spark.read.parquet(f"{small}/applications.parquet")
    prepared = sequences.prepare_sequence_buckets(
        tx, apps, spark.read.parquet(f"{small}/bin_edges.parquet"), spark.read.parquet(f"{small}/length_buckets.parquet")
    )
    path = str(tmp_path / "buckets")
    sequences.write_sequence_buckets(prepared, path)
    lengths = sorted({r.bucket_len for r in prepared.select("bucket_len").distinct().collect()})[:2]
    back = sequences.read_sequence_buckets(spark, path, lengths)
    assert "PartitionFilters: [bucket_len" in back._jdf.queryExecution().executedPlan().toString()
    expected = sorted(r.app_id for r in prepared.filter(F.col("bucket_len").isin(lengths)).collect())
    assert sorted(r.app_id for r in back.collect()) == expected


def test_shuffle_order_is_seeded_permutation(spark, small):
    a = jobs.shuffle_bucket_order(spark, small, seed=3, epoch=1).collect()
    b = jobs.shuffle_bucket_order(spark, small, seed=3, epoch=1).collect()
    c = jobs.shuffle_bucket_order(spark, small, seed=3, epoch=2).collect()
    key = lambda rows: {(r.shard, r.bucket_len): r.order for r in rows}
    assert key(a) == key(b)
    assert sorted(key(a).values()) == list(range(1, len(a) + 1))
    assert set(key(a)) == set(key(c))


def test_batches_respect_size(spark, small):
    got = jobs.assign_batches(spark, small, batch_size=2, shards=3).collect()
    from collections import Counter

    sizes = Counter((r.shard, r.bucket_len, r.batch_index) for r in got)
    assert max(sizes.values()) <= 2
    assert all(r.shard == r.app_id % 3 for r in got)


def test_large_n_uses_positions_and_agrees(spark, medium):
    tx = spark.read.parquet(f"{medium}/transactions.parquet")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        by_positions = sorted(tuple(r) for r in sequences.last_n_transactions(tx, 40).select("app_id", "transaction_number").collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    by_window = sorted(tuple(r) for r in sequences.last_n_transactions(tx, 40).select("app_id", "transaction_number").collect())
    assert by_positions == by_window


def test_applications_csv(spark, tmp_path):
    from spendlens.sources.tables import read_applications_csv

    path = tmp_path / "apps.csv"
    path.write_text("app_id,product\n1,3\n2,0\n")
    rows = read_applications_csv(spark, str(path)).collect()
    assert [(r.app_id, r.product, r.flag) for r in rows] == [(1, 3, None), (2, 0, None)]


def test_lengths_alone_equal_those_of_prepared_sequences(spark, odd):
    columns = ["app_id", "product", "flag", "sequence_length", "bucket_len"]
    alone = jobs._lengths(spark, odd)
    assert sorted(alone.select("app_id", "bucket_len", "sequence_length").collect()) == sorted(
        jobs._prepared(spark, odd).select("app_id", "bucket_len", "sequence_length").collect()
    )
    assert alone.columns == columns and "mcc" not in alone._jdf.queryExecution().executedPlan().toString()


def test_rows_move_once_for_sequences_and_long_histories_give_the_same(spark):
    """The transactions are made up for the test: application k has about 2^k of them."""
    codes = [f"cast(pmod(hash(id, {i}), 9) as {'double' if c == 'amnt' else 'int'}) as {c}" for i, c in enumerate(SEQUENCE_CHANNELS)]
    rows = spark.range(1, 1000).selectExpr("cast(floor(log2(id)) as long) as app_id", "id as transaction_number", *codes)
    edges = {"amnt": [1.0, 5.0], "days_before": [3.0], "hour_diff": [2.0, 4.0]}
    found = [sequences.build_sequences(rows, edges, 50, longest) for longest in (10**6, 60)]
    assert found[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    together, spread = [{r.app_id: r for r in f.collect()} for f in found]
    assert together == spread and max(r.sequence_length for r in spread.values()) == 50


def test_shuffle_files_go_with_their_query(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = files()
    with shuffles_removed(spark):
        assert spark.range(1000).repartition(5, "id").groupBy("id").count().count() == 1000
        until = time.monotonic() + 20
        while files() - before and time.monotonic() < until:
            time.sleep(0.1)
        assert not files() - before
