"""Ordered, binned and padded transaction sequences.

Truncation to the latest N rows runs as ``row_number() <= N`` over a window
per application; Spark plans it with a per-partition group limit before the
shuffle, so a hot application ships at most N rows per map task.  Step numbers
over whole histories and batch places use the range-split positions of
:mod:`spendlens.operators.positions` instead of an unbounded window.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import digitize, pad_right
from spendlens.operators.positions import value_positions
from spendlens.schema import DENSE_CHANNELS, SEQUENCE_CHANNELS
from spendlens.session import checkpointed

KEY = "app_id"
ORDER = "transaction_number"
SHARES = 32


def collect_edges(bin_edges: DataFrame) -> dict[str, list[float]]:
    """Bin edges per dense feature; the table has one row per feature."""
    return {r.feature: [float(e) for e in r.edges] for r in bin_edges.select("feature", "edges").collect()}


def collect_lengths(length_buckets: DataFrame) -> DataFrame:
    return length_buckets.select(F.col("sequence_length").cast("int"), F.col("padded_length").cast("int").alias("bucket_len"))


def bin_dense_features(transactions: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Bin numbers of the scaled amount, the days before and the hour gap."""
    return transactions.select(
        KEY, ORDER, *[digitize(c, edges[c]).alias(f"{c}_bin") for c in DENSE_CHANNELS]
    )


def step_codes(transactions: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """The 18 integer steps of each row in channel order: dense channels binned,
    NULL codes as 0."""
    cols = []
    for c in SEQUENCE_CHANNELS:
        if c in DENSE_CHANNELS:
            cols.append(digitize(c, edges[c]).alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c))
    return transactions.select(KEY, ORDER, *cols)


def last_n_transactions(transactions: DataFrame, n: int = 750, spread: bool = True) -> DataFrame:
    """Each application's latest ``n`` rows by transaction number (all if fewer).

    Each application is limited in shares of its rows first, so the copies of a hot
    one that many map tasks leave do not meet in one task.  Up to Spark's
    group-limit threshold both windows are planned with a limit before the
    shuffle.  Above it, the rows after each
    transaction number come from range-split positions instead, so a hot
    application is never sorted in one task.

    Without ``spread`` there are no shares, so rows move once.  That is for rows that
    few tasks read, as each of them leaves up to ``n`` rows of an application.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    threshold = int(transactions.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if n > threshold:
        return _last_n_by_positions(transactions, n)
    # A share is constant within a map task, so the limit before the shuffle still works;
    # of each application at most SHARES * n rows are left for the last step.
    kept = transactions.withColumn("_share", F.spark_partition_id() % SHARES)
    for keys in ([KEY, "_share"], [KEY]) if spread else ([KEY],):
        latest = Window.partitionBy(*keys).orderBy(F.col(ORDER).desc())
        kept = kept.withColumn("_from_end", F.row_number().over(latest)).filter(F.col("_from_end") <= n).drop("_from_end")
    return kept.drop("_share")


def _last_n_by_positions(transactions: DataFrame, n: int) -> DataFrame:
    """``last_n_transactions`` for large ``n``: keep a transaction number's copies
    while fewer than ``n`` rows of the application come after them."""
    counts = transactions.groupBy(KEY, ORDER).agg(F.count(F.lit(1)).alias("cnt"))
    pos = value_positions(counts, [KEY], ORDER)
    after = F.col("group_total") - F.col("below") - F.col("cnt")
    keep = pos.select(KEY, ORDER, F.least(F.col("cnt"), F.lit(n) - after).alias("_keep")).filter(F.col("_keep") > 0)
    copies = Window.partitionBy(KEY, ORDER).orderBy(F.lit(1))
    joined = transactions.join(keep, [KEY, ORDER], "inner")
    numbered = joined.withColumn("_copy", F.row_number().over(copies))
    return numbered.filter(F.col("_copy") <= F.col("_keep")).select(*transactions.columns)


def order_transactions(transactions: DataFrame) -> DataFrame:
    """Step position of every row from oldest to newest, and its place from the end.

    Copies of one transaction number get consecutive positions.  The count of
    earlier rows comes from the range-split positions, so a long history is
    never sorted in a single task.
    """
    counts = transactions.groupBy(KEY, ORDER).agg(F.count(F.lit(1)).alias("cnt"))
    pos = value_positions(counts, [KEY], ORDER).select(KEY, ORDER, "below", "group_total")
    copies = Window.partitionBy(KEY, ORDER).orderBy(F.lit(1))
    numbered = transactions.select(KEY, ORDER).join(pos, [KEY, ORDER], "inner")
    position = F.col("below") + F.row_number().over(copies)
    return numbered.select(
        KEY, ORDER, position.cast("long").alias("position"), (F.col("group_total") + 1 - position).cast("long").alias("from_end")
    )


def write_ordered(transactions: DataFrame, path: str, partitions: int | None = None) -> None:
    """Writes transactions clustered by application and sorted by transaction number.

    Range partitioning on ``(app_id, transaction_number)`` keeps each file a
    contiguous key range and splits a long history over several files.
    """
    n = partitions or int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        transactions.repartitionByRange(n, KEY, ORDER)
        .sortWithinPartitions(KEY, ORDER)
        .write.mode("overwrite")
        .parquet(path)
    )


def truncation_report(transactions: DataFrame, n: int = 750) -> DataFrame:
    """Applications with more than ``n`` rows: row count, dropped rows, the first
    kept transaction number and the largest one."""
    sizes = transactions.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), F.max(ORDER).alias("max_number"))
    long_apps = sizes.filter(F.col("rows") > n)
    kept = last_n_transactions(transactions.select(KEY, ORDER), n).groupBy(KEY).agg(F.min(ORDER).alias("first_kept"))
    return long_apps.join(kept, KEY, "inner").select(
        KEY, "rows", (F.col("rows") - n).alias("dropped"), "first_kept", "max_number"
    )


def field_of(name: str):
    return lambda s: s.getField(name)


def build_sequences(transactions: DataFrame, edges: dict[str, list[float]], n: int = 750, longest: int = 100_000) -> DataFrame:
    """``(app_id, sequence_length, sequences)``: the 18 channel arrays of the latest
    ``n`` rows, oldest first, unpadded.

    Rows move once, as small codes.  Only of applications with more than ``longest``
    rows, the latest are found in shares first (see :func:`last_n_transactions`).
    """
    steps = step_codes(transactions, edges)
    long = checkpointed(transactions.groupBy(KEY).agg(F.count("*").alias("n")).filter(F.col("n") > longest).select(KEY))
    if not long.isEmpty():
        long = F.broadcast(long)  # one row per ``longest`` transactions at most
        steps = steps.join(long, KEY, "left_anti").unionByName(last_n_transactions(steps.join(long, KEY, "left_semi"), n))
    steps = last_n_transactions(steps, n, spread=False)
    packed = steps.select(KEY, F.struct(F.col(ORDER), *[F.col(c) for c in SEQUENCE_CHANNELS]).alias("s"))
    grouped = packed.groupBy(KEY).agg(F.array_sort(F.collect_list("s")).alias("steps"))
    channels = F.array(*[F.transform("steps", field_of(c)) for c in SEQUENCE_CHANNELS])
    return grouped.select(KEY, F.size("steps").cast("int").alias("sequence_length"), channels.alias("sequences"))


def with_padded_length(sequences: DataFrame, length_buckets: DataFrame) -> DataFrame:
    """Adds ``bucket_len``, the padded length of the sequence length; an unmapped length fails the job."""
    lengths = F.broadcast(collect_lengths(length_buckets))
    joined = sequences.join(lengths, "sequence_length", "left")
    message = F.concat(F.lit("no padded length for sequence length "), F.col("sequence_length").cast("string"))
    bucket = F.when(F.col("bucket_len").isNull(), F.raise_error(message)).otherwise(F.col("bucket_len")).cast("int")
    return joined.withColumn("bucket_len", bucket)


def pad_sequences(sequences: DataFrame, length_buckets: DataFrame) -> DataFrame:
    """Adds ``bucket_len`` and pads every channel to it."""
    return with_padded_length(sequences, length_buckets).withColumn(
        "sequences", F.transform("sequences", lambda a: pad_right(a, F.col("bucket_len")))
    )


def sequence_lengths(transactions: DataFrame, applications: DataFrame, length_buckets: DataFrame, n: int = 750) -> DataFrame:
    """What :func:`prepare_sequence_buckets` returns but the sequences, from row counts alone."""
    counts = transactions.groupBy(KEY).agg(F.least(F.count("*"), F.lit(n)).cast("int").alias("sequence_length"))
    listed = counts.join(applications.select(KEY, "product", "flag").distinct(), KEY)
    return with_padded_length(listed, length_buckets).select(KEY, "product", "flag", "sequence_length", "bucket_len")


def prepare_sequence_buckets(
    transactions: DataFrame,
    applications: DataFrame,
    bin_edges: DataFrame,
    length_buckets: DataFrame,
    n: int = 750,
) -> DataFrame:
    """Binned, truncated and padded channel sequences of listed applications, with
    product, label, sequence length and padded length."""
    edges = collect_edges(bin_edges)
    seqs = build_sequences(transactions, edges, n)
    apps = applications.select(KEY, "product", "flag").distinct()
    listed = seqs.join(apps, KEY, "inner")
    padded = pad_sequences(listed, length_buckets)
    return padded.select(KEY, "product", "flag", "sequence_length", "bucket_len", "sequences")


PREPARED_COLUMNS = ["app_id", "product", "flag", "sequence_length", "bucket_len", "sequences"]


def write_sequence_buckets(prepared: DataFrame, path: str) -> None:
    """Stores prepared sequences as Parquet partitioned by padded length."""
    prepared.write.mode("overwrite").partitionBy("bucket_len").parquet(path)


def read_sequence_buckets(spark, path: str, lengths: Iterable[int] | None = None) -> DataFrame:
    """Reads stored sequences back, only the given padded lengths if any (the
    filter prunes partitions, so other folders are never opened)."""
    df = spark.read.parquet(path)
    if lengths is not None:
        df = df.filter(F.col("bucket_len").isin([int(x) for x in lengths]))
    return df.select(
        F.col("app_id").cast("long"),
        F.col("product").cast("int"),
        F.col("flag").cast("int"),
        F.col("sequence_length").cast("int"),
        F.col("bucket_len").cast("int"),
        "sequences",
    )


def bucket_summary(prepared: DataFrame) -> DataFrame:
    """Per padded length: applications, labelled, positives, steps, cells and the
    share of cells that are padding."""
    return prepared.groupBy("bucket_len").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count("flag").alias("labelled"),
        F.count_if(F.col("flag") == 1).alias("positives"),
        F.sum(F.col("sequence_length").cast("long")).alias("steps"),
        (F.count(F.lit(1)) * F.first("bucket_len")).cast("long").alias("cells"),
    ).withColumn("padding_share", 1 - F.col("steps") / F.col("cells"))


def split_channels(prepared: DataFrame, channels: Sequence[str] = SEQUENCE_CHANNELS) -> DataFrame:
    """One row per application and channel with the channel's padded array."""
    names = F.array(*[F.lit(c) for c in channels])
    exploded = prepared.select(KEY, "bucket_len", F.posexplode("sequences").alias("pos", "values"))
    return exploded.select(KEY, F.element_at(names, F.col("pos") + 1).alias("channel"), "bucket_len", "values")


def assign_batches(prepared: DataFrame, batch_size: int = 128, shards: int = 50) -> DataFrame:
    """Batch number of each application within its (shard, padded length) group,
    in app_id order; batches never span groups."""
    keyed = prepared.select(KEY, F.pmod(F.col(KEY), F.lit(shards)).cast("int").alias("shard"), "bucket_len")
    counts = keyed.withColumn("cnt", F.lit(1))
    pos = value_positions(counts, ["shard", "bucket_len"], KEY)
    return pos.select(KEY, "shard", "bucket_len", F.floor(F.col("below") / batch_size).cast("int").alias("batch_index"))


def shuffle_bucket_order(batches: DataFrame, seed: int, epoch: int) -> DataFrame:
    """A seeded permutation of the (shard, padded length) groups for one epoch.

    The place depends only on seed, epoch and the group keys.  The groups number
    at most shards x padded lengths, so one ordered window over them is cheap.
    """
    groups = batches.select("shard", "bucket_len").distinct()
    key = F.xxhash64(F.lit(seed), F.lit(epoch), F.col("shard"), F.col("bucket_len"))
    w = Window.orderBy(key, "shard", "bucket_len")
    return groups.select("shard", "bucket_len", F.lit(epoch).cast("int").alias("epoch"), F.row_number().over(w).cast("long").alias("order"))
