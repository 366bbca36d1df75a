"""Exact positions of values inside groups, without sending a group to one task.

Medians, averaged-tie ranks, ROC AUC and step numbers all need, for a value in
a group, the number of the group's rows with a smaller value.  A window
partitioned by the group would do it, but it moves a whole group into one task,
and a single application may hold a third of all transactions.

The plan here splits every group by value range instead:

1. the caller collapses rows to ``(group, value, cnt)``, which is an aggregation
   with map-side combine, hashed on group *and* value;
2. cut points of the value column (an approximate quantile sketch, a pass over
   the data) divide the value axis into ``R`` ranges of about equal size;
3. per ``(group, range)`` a running sum gives the count below inside the range,
   and a prefix sum over the small ``(group, range)`` table gives the count in
   earlier ranges.

No partition holds more than about ``|rows| / R`` rows of any group, the cut
points only decide the split and never change a result, and everything stays
inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import checkpointed

_RANGE = "_value_range"
_RANGE_INPUT = "_value_range_input"


def default_ranges(df: DataFrame) -> int:
    """Two value ranges per shuffle partition, so range count follows the cluster size."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, 2 * parts)


def _cut_points(df: DataFrame, value_col: str, ranges: int) -> list[float]:
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.stat.approxQuantile(value_col, probs, 1.0 / (4 * ranges))
    finite = sorted({float(c) for c in cuts if c == c and c not in (float("inf"), float("-inf"))})
    return finite


def with_value_range(df: DataFrame, value_col: str, ranges: int | None = None) -> DataFrame:
    """Adds ``_value_range``, a range number that never decreases as the value grows.

    NaN falls in the last range, as it sorts after every number in Spark.
    """
    n = default_ranges(df) if ranges is None else ranges
    cuts = _cut_points(df.select(F.col(value_col).cast("double").alias(value_col)), value_col, n)
    if not cuts:
        return df.withColumn(_RANGE, F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    staged = df.withColumn(_RANGE_INPUT, F.col(value_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=_RANGE_INPUT, outputCol=_RANGE, handleInvalid="keep").transform(staged)
    return bucketed.drop(_RANGE_INPUT)


def value_positions(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "cnt",
    ranges: int | None = None,
) -> DataFrame:
    """Adds ``below`` and ``group_total`` to distinct ``(group, value)`` rows.

    ``counts`` has one row per group and non-null value, with a positive count
    in ``count_col``.  ``below`` is the sum of counts of the group's smaller
    values; ``group_total`` the group's whole count.
    """
    groups = list(group_cols)
    # The counts feed both the cut points and the ranking; a checkpoint computes
    # them once and cuts the lineage before the second pass.
    ranged = with_value_range(checkpointed(counts), value_col, ranges)

    in_range = Window.partitionBy(*groups, _RANGE).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below_in_range", F.coalesce(F.sum(count_col).over(in_range), F.lit(0)))

    totals = ranged.groupBy(*groups, _RANGE).agg(F.sum(count_col).alias("_range_total"))
    earlier = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        _RANGE,
        F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_range_offset"),
        F.sum("_range_total").over(whole).alias("group_total"),
    )
    joined = local.join(offsets, on=[*groups, _RANGE], how="inner")
    return joined.select(
        *[c for c in counts.columns],
        (F.col("_range_offset") + F.col("_below_in_range")).alias("below"),
        F.col("group_total"),
    )


def averaged_rank(below: Column | str = "below", cnt: Column | str = "cnt") -> Column:
    """Ascending rank from 1 where tied values share the mean of their positions."""
    below_c = F.col(below) if isinstance(below, str) else below
    cnt_c = F.col(cnt) if isinstance(cnt, str) else cnt
    return below_c.cast("double") + (cnt_c.cast("double") + F.lit(1.0)) / F.lit(2.0)


def group_medians(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str = "cnt",
    ranges: int | None = None,
) -> DataFrame:
    """Exact lower and upper middle values per group: ``(group, median_lo, median_hi, n)``.

    For an odd count both are the middle value; for an even count they are the
    two middle values, whose mean is the median.
    """
    groups = list(group_cols)
    pos = value_positions(counts, groups, value_col, count_col, ranges)
    k_lo = F.floor((F.col("group_total") + 1) / 2)
    k_hi = F.floor((F.col("group_total") + 2) / 2)
    covers_lo = (F.col("below") < k_lo) & (k_lo <= F.col("below") + F.col(count_col))
    covers_hi = (F.col("below") < k_hi) & (k_hi <= F.col("below") + F.col(count_col))
    middle = pos.filter(covers_lo | covers_hi)
    return middle.groupBy(*groups).agg(
        F.max(F.when(covers_lo, F.col(value_col))).alias("median_lo"),
        F.max(F.when(covers_hi, F.col(value_col))).alias("median_hi"),
        F.max("group_total").alias("n"),
    )
