"""Per-application features of a transaction log.

Every aggregate here groups by ``app_id`` with map-side partial aggregation, or
by ``(app_id, feature, value)`` first and by ``app_id`` second, so a hot
application is combined in every map task before anything is shuffled.  Exact
medians use :mod:`spendlens.operators.positions`, which never sends a whole
application to one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.columns import descale_amount, missing_as_null, unpivot_features
from spendlens.operators.positions import group_medians
from spendlens.schema import (
    AMOUNT_PROFILE_COLUMNS,
    DISTINCT_FEATURES,
    GAP_COLUMNS,
    GAP_PROFILE_COLUMNS,
    MODE_FEATURES,
    PIVOT_FEATURES,
)
from spendlens.session import ship_package

KEY = "app_id"


def _medians(values: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    counts = values.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    return group_medians(counts, group_cols, value_col)


def numeric_profile(
    transactions: DataFrame, amounts: bool = True, gaps: bool = True, legacy_labels: bool = False, together: bool = False
) -> DataFrame:
    """Amount and time-gap statistics per application from one aggregate and one
    exact-median plan shared by the three numeric columns.

    With ``together`` the aggregate also sorts each application's values for the
    medians.  That is for rows that lie together by application, with no very long history.

    Amount columns (``amounts``): count, mean, extremes, sum, exact median,
    sample deviation and zero-amount count and share of ``amnt`` and the
    de-scaled ``amnt_rub``; a value is missing when ``amnt`` is NULL or NaN, and
    ``zero_count`` tests ``amnt = 0`` for both.  With ``legacy_labels`` three
    labels are shifted the way the boosted models were trained: ``_zero_count``
    holds the median, ``_median`` the deviation, ``_std`` the zero count (NULL
    when none) and ``_zero_share`` the median over the count.

    Gap columns (``gaps``): mean, extremes, sum, exact median and sample
    deviation of ``hour_diff`` and ``days_before`` as doubles; an all-NULL
    column sums to 0.
    """
    wanted = ([missing_as_null("amnt").alias("amnt")] if amounts else []) + (
        [F.col(c).cast("double").alias(c) for c in GAP_COLUMNS] if gaps else []
    )
    rows = transactions.select(KEY, *wanted)
    rub = descale_amount("amnt")
    aggs = []
    if amounts:
        aggs += [
            F.count("amnt").alias("n"),
            F.avg("amnt").alias("amnt_mean"),
            F.max("amnt").alias("mx"),
            F.min("amnt").alias("mn"),
            F.coalesce(F.sum("amnt"), F.lit(0.0)).alias("amnt_sum"),
            F.stddev_samp("amnt").alias("amnt_std"),
            F.count_if(F.col("amnt") == 0).alias("zeros"),
            F.avg(rub).alias("amnt_rub_mean"),
            F.coalesce(F.sum(rub), F.lit(0.0)).alias("amnt_rub_sum"),
            F.stddev_samp(rub).alias("amnt_rub_std"),
        ]
    if gaps:
        for c in GAP_COLUMNS:
            aggs += [
                F.avg(c).alias(f"{c}_mean"),
                F.max(c).alias(f"{c}_max"),
                F.min(c).alias(f"{c}_min"),
                F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum"),
                F.stddev_samp(c).alias(f"{c}_std"),
            ]
    median_cols = (["amnt"] if amounts else []) + (list(GAP_COLUMNS) if gaps else [])
    if together:
        out = rows.groupBy(KEY).agg(*aggs, *[F.array_sort(F.collect_list(c)).alias(f"{c}__sorted") for c in median_cols])
        # Of an odd number of values both are the middle one; without values both are NULL.
        middles = {"lo": "(size({0}) - 1) div 2", "hi": "size({0}) div 2"}
        out = out.withColumns(
            {f"{c}__{end}": F.expr(f"get({{0}}, cast({at} as int))".format(f"{c}__sorted")) for c in median_cols for end, at in middles.items()}
        )
    else:
        long = rows.select(KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in median_cols])))
        med = _medians(long, [KEY, "feature"], "value")
        middles = med.groupBy(KEY).agg(
            *[
                agg
                for c in median_cols
                for agg in (
                    F.max(F.when(F.col("feature") == c, F.col("median_lo"))).alias(f"{c}__lo"),
                    F.max(F.when(F.col("feature") == c, F.col("median_hi"))).alias(f"{c}__hi"),
                )
            ]
        )
        out = rows.groupBy(KEY).agg(*aggs).join(middles, KEY, "left")
    cols: dict[str, F.Column] = {}
    names: list[str] = []
    if amounts:
        lo, hi = F.col("amnt__lo"), F.col("amnt__hi")
        amnt_median = (lo + hi) / 2
        rub_median = (descale_amount(lo) + descale_amount(hi)) / 2
        n = F.col("n")
        zeros = F.col("zeros")
        cols.update(
            {
                "amnt_count": n,
                "amnt_mean": F.col("amnt_mean"),
                "amnt_max": F.col("mx"),
                "amnt_min": F.col("mn"),
                "amnt_sum": F.col("amnt_sum"),
                "amnt_rub_count": n,
                "amnt_rub_mean": F.col("amnt_rub_mean"),
                "amnt_rub_max": descale_amount("mx"),
                "amnt_rub_min": descale_amount("mn"),
                "amnt_rub_sum": F.col("amnt_rub_sum"),
            }
        )
        for prefix, median, std in (("amnt", amnt_median, F.col("amnt_std")), ("amnt_rub", rub_median, F.col("amnt_rub_std"))):
            if legacy_labels:
                cols[f"{prefix}_median"] = std
                cols[f"{prefix}_std"] = F.when(zeros > 0, zeros.cast("double"))
                cols[f"{prefix}_zero_count"] = median
                cols[f"{prefix}_zero_share"] = F.try_divide(median, n.cast("double"))
            else:
                cols[f"{prefix}_median"] = median
                cols[f"{prefix}_std"] = std
                cols[f"{prefix}_zero_count"] = zeros
                cols[f"{prefix}_zero_share"] = F.try_divide(zeros.cast("double"), n.cast("double"))
        names += AMOUNT_PROFILE_COLUMNS[1:]
    if gaps:
        for c in GAP_COLUMNS:
            for stat in ("mean", "max", "min", "sum", "std"):
                cols[f"{c}_{stat}"] = F.col(f"{c}_{stat}")
            cols[f"{c}_median"] = (F.col(f"{c}__lo") + F.col(f"{c}__hi")) / 2
        names += GAP_PROFILE_COLUMNS[1:]
    return out.select(F.col(KEY), *[cols[c].alias(c) for c in names])


def amount_profile(transactions: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Count, mean, extremes, sum, exact median, sample deviation and zero count and
    share of the scaled amount ``amnt`` and the de-scaled amount ``amnt_rub``
    (see :func:`numeric_profile`)."""
    return numeric_profile(transactions, amounts=True, gaps=False, legacy_labels=legacy_labels)


def time_gap_profile(transactions: DataFrame) -> DataFrame:
    """Mean, extremes, sum, exact median and sample deviation of ``hour_diff`` and
    ``days_before``, all as doubles; an all-NULL column sums to 0."""
    return numeric_profile(transactions, amounts=False, gaps=True)


def category_histogram(transactions: DataFrame, features: Sequence[str] = MODE_FEATURES, keep_null_values: bool = False) -> DataFrame:
    """Rows per ``(app_id, feature, value)``: ``rows``, ``amnt_count`` and ``amnt_sum``.

    This one aggregate is the state behind modes, mode shares, distinct counts
    and amount pivots.  NULL values are dropped unless ``keep_null_values``,
    which keeps one NULL row per ``(app_id, feature)`` so that applications
    whose feature is always NULL still appear.
    """
    amnt = missing_as_null("amnt")
    long = transactions.select(KEY, amnt.alias("amnt"), *features).select(
        KEY, F.inline(unpivot_features([KEY], features, extra=["amnt"]))
    )
    if not keep_null_values:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy(KEY, "feature", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("amnt").alias("amnt_count"),
        F.coalesce(F.sum("amnt"), F.lit(0.0)).alias("amnt_sum"),
    )


def _other_key(keys: pa.Array) -> np.ndarray:
    """Whether each row but the first has another key than the row before; missing ones are equal."""
    if pa.types.is_struct(keys.type):
        return np.logical_or.reduce([_other_key(part) for part in keys.flatten()])
    before, after = keys[:-1], keys[1:]
    missing = pc.xor(before.is_null(), after.is_null())
    return pc.coalesce(pc.not_equal(before, after), missing).to_numpy(zero_copy_only=False)


def _summarise_codes(rows: pa.RecordBatch, starts: np.ndarray, columns: Sequence[tuple[str, str, int | None]]) -> list[pa.Array]:
    """The ``columns`` of :func:`code_summaries` for the applications that begin at ``starts``."""
    apps = len(starts)
    app = np.repeat(np.arange(apps), np.diff(starts, append=rows.num_rows))
    amnt = rows.column("amnt")
    has_amnt, amnt = amnt.is_valid().to_numpy(zero_copy_only=False), amnt.fill_null(0.0).to_numpy()
    found: dict[tuple[str, str, int | None], pa.Array] = {}
    for feature in dict.fromkeys(f for _, f, _ in columns):
        code = rows.column(feature)
        present = np.flatnonzero(code.is_valid().to_numpy(zero_copy_only=False))
        code = code.fill_null(0).to_numpy().astype(np.int64)[present]
        low, span = (code.min(), code.max() - code.min() + 1) if len(code) else (0, 1)
        cell = app[present] * span + (code - low)
        order = np.argsort(cell)
        cell = cell[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))  # of each application and code
        count = np.diff(first, append=len(cell))
        owner, value = cell[first] // span, cell[first] % span + low
        most = np.zeros(apps, dtype=np.int64)
        np.maximum.at(most, owner, count)
        absent = most == 0
        top = np.flatnonzero(count == most[owner])
        top = top[np.diff(owner[top], prepend=-1) > 0]  # the smallest code among ties
        for stat, _, wanted in (c for c in columns if c[1] == feature):
            if stat == "most_pop":
                out = np.zeros(apps, dtype=np.int32)
                out[owner[top]] = value[top]
            elif stat == "most_pop_share":
                out = most / np.maximum(np.bincount(owner, count, apps), 1)
            elif stat == "nunique":
                out = np.bincount(owner, minlength=apps)
            else:
                its = present[code == wanted]
                out = np.bincount(app[its], has_amnt[its], apps)
                if stat == "mean":
                    out = np.bincount(app[its], amnt[its], apps) / np.maximum(out, 1)
            kind = {"most_pop": pa.int32(), "nunique": pa.int64()}.get(stat, pa.float64())
            found[stat, feature, wanted] = pa.array(out, mask=absent if stat.startswith("most_pop") else None).cast(kind)
    return [found[c] for c in columns]


def code_summaries(transactions: DataFrame, columns: dict[str, tuple[str, str, int | None]]) -> DataFrame:
    """``app_id`` and the given columns, from rows that lie together by application, with no very long history.

    A column is named after ``(statistic, feature, code)``: ``most_pop``, ``most_pop_share`` or
    ``nunique`` of a coded feature, or the ``mean`` or ``count`` of the non-missing amounts
    with one code, 0 without any.  Each task goes through its rows once, sorted by
    application, so that no row is made per application, feature and code.
    """
    ship_package(transactions.sparkSession)
    types = {"most_pop": T.IntegerType(), "nunique": T.LongType()}
    fields = [T.StructField(n, types.get(stat, T.DoubleType())) for n, (stat, _, _) in columns.items()]
    wanted = list(columns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last application so far, which may go on
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            if not rows.num_rows:
                continue
            starts = np.flatnonzero(np.append(True, _other_key(rows.column(KEY))))
            held = rows.slice(starts[-1])
            if len(starts) > 1:
                yield summarised(rows.slice(0, starts[-1]), starts[:-1])
        if held is not None:
            yield summarised(held, np.zeros(1, dtype=np.int64))

    def summarised(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        keys = rows.column(KEY).take(pa.array(starts))
        return pa.RecordBatch.from_arrays([keys, *_summarise_codes(rows, starts, wanted)], names=[KEY, *columns])

    used = [F.col(f).cast("int").alias(f) for f in dict.fromkeys(f for _, f, _ in wanted)]
    rows = transactions.select(KEY, missing_as_null("amnt").alias("amnt"), *used).sortWithinPartitions(KEY)
    return rows.mapInArrow(run, T.StructType([transactions.schema[KEY], *fields]))


def merge_category_histogram(histogram: DataFrame, transactions: DataFrame, features: Sequence[str] = MODE_FEATURES) -> DataFrame:
    """``histogram`` with further transactions counted in; both are added up in one aggregate."""
    amnt = missing_as_null("amnt")
    long = transactions.select(KEY, amnt.alias("amnt"), *features).select(KEY, F.inline(unpivot_features([KEY], features, extra=["amnt"])))
    single = long.filter(F.col("value").isNotNull()).select(
        KEY,
        "feature",
        "value",
        F.lit(1).cast("long").alias("rows"),
        F.col("amnt").isNotNull().cast("long").alias("amnt_count"),
        F.coalesce("amnt", F.lit(0.0)).alias("amnt_sum"),
    )
    sums = [F.sum(c).alias(c) for c in ("rows", "amnt_count", "amnt_sum")]
    return histogram.unionByName(single).groupBy(KEY, "feature", "value").agg(*sums)


def category_mode(transactions: DataFrame, features: Sequence[str] = MODE_FEATURES) -> DataFrame:
    """Most frequent value per application and feature (the smallest among ties) and
    its share of the non-NULL rows; both NULL when the feature is always NULL."""
    hist = category_histogram(transactions, features, keep_null_values=True)
    present = F.col("value").isNotNull()
    ranked = F.struct((-F.col("rows")).alias("neg_rows"), F.col("value").alias("value"))
    return hist.groupBy(KEY, "feature").agg(
        F.min_by(F.when(present, F.col("value")), F.when(present, ranked)).alias("most_pop"),
        F.try_divide(
            F.max(F.when(present, F.col("rows"))).cast("double"),
            F.sum(F.when(present, F.col("rows"))).cast("double"),
        ).alias("most_pop_share"),
    )


def modes_wide(modes: DataFrame, features: Sequence[str] = MODE_FEATURES) -> DataFrame:
    """``{feature}_most_pop`` and ``{feature}_most_pop_share`` columns per application."""
    aggs = []
    for f in features:
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("most_pop"))).alias(f"{f}_most_pop"))
        aggs.append(F.max(F.when(F.col("feature") == f, F.col("most_pop_share"))).alias(f"{f}_most_pop_share"))
    return modes.groupBy(KEY).agg(*aggs)


def category_distinct_counts(transactions: DataFrame, features: Sequence[str] = DISTINCT_FEATURES) -> DataFrame:
    """Exact number of distinct non-NULL values per application of each feature.

    Counted from the ``(app_id, feature, value)`` histogram, so one shuffle
    serves all features and a hot application is spread by value.
    """
    hist = category_histogram(transactions, features, keep_null_values=True)
    return hist.groupBy(KEY).agg(
        *[F.count_if((F.col("feature") == f) & F.col("value").isNotNull()).alias(f"{f}_nunique") for f in features]
    )


def amount_pivot(transactions: DataFrame, features: Sequence[str] = PIVOT_FEATURES) -> DataFrame:
    """Pivot cells per ``(app_id, feature, value)``: mean and count of non-missing
    ``amnt``; the mean is 0 when the count is 0."""
    hist = category_histogram(transactions, features)
    return hist.select(
        KEY,
        "feature",
        "value",
        F.coalesce(F.try_divide(F.col("amnt_sum"), F.col("amnt_count").cast("double")), F.lit(0.0)).alias("mean_amnt"),
        F.col("amnt_count").alias("count_amnt"),
    )


def value_catalog(transactions: DataFrame, embedding_sizes: DataFrame, features: Sequence[str] = MODE_FEATURES) -> DataFrame:
    """Global values of each coded feature with row and application counts and
    whether the value lies in 0..the feature's cardinality."""
    hist = category_histogram(transactions, features)
    per_value = hist.groupBy("feature", "value").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("apps")
    )
    sizes = F.broadcast(embedding_sizes.select("feature", "cardinality"))
    return per_value.join(sizes, "feature", "left").select(
        "feature",
        "value",
        "rows",
        "apps",
        F.coalesce((F.col("value") >= 0) & (F.col("value") <= F.col("cardinality")), F.lit(False)).alias("in_range"),
    )


def zero_amount_features(transactions: DataFrame) -> DataFrame:
    """Zero-amount rows per application, their share of non-missing amounts and a flag."""
    amnt = missing_as_null("amnt")
    return transactions.groupBy(KEY).agg(
        F.count_if(amnt == 0).alias("zero_rows"),
        F.try_divide(F.count_if(amnt == 0).cast("double"), F.count(amnt).cast("double")).alias("zero_share"),
        (F.count_if(amnt == 0) > 0).alias("has_zero"),
    )


def amount_counts(transactions: DataFrame) -> DataFrame:
    """``(app_id, amnt, cnt)``: rows per application and amount, with missing
    amounts (NULL or NaN) as one NULL group; the mergeable state of the profile."""
    return (
        transactions.select(KEY, missing_as_null("amnt").alias("amnt"))
        .groupBy(KEY, "amnt")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def merge_amount_counts(counts: DataFrame, transactions: DataFrame) -> DataFrame:
    """``amount_counts`` rows with further transactions counted in; both are added up in one aggregate."""
    single = transactions.select(KEY, missing_as_null("amnt").alias("amnt"), F.lit(1).cast("long").alias("cnt"))
    return counts.unionByName(single).groupBy(KEY, "amnt").agg(F.sum("cnt").alias("cnt"))


def amount_profile_from_counts(counts: DataFrame, together: bool = False) -> DataFrame:
    """The amount profile of ``amount_counts`` rows, exact without the raw rows.

    Sums are weighted by the count; the sample deviation uses the sums of
    squares around zero, which is accurate for these amount ranges, and is 0
    exactly when all values are equal.  Medians come from the range-split
    positions over the counts or, with ``together``, from the sorted values of each
    application (see :func:`numeric_profile`).
    """
    v = F.col("amnt")
    c = F.col("cnt")
    rub = descale_amount(v)
    present = v.isNotNull()
    stats = counts.groupBy(KEY).agg(
        F.sum(F.when(present, c).otherwise(0)).alias("n"),
        F.sum(c * v).alias("s1"),
        F.sum(c * v * v).alias("s2"),
        F.max(v).alias("mx"),
        F.min(v).alias("mn"),
        F.sum(F.when(v == 0, c).otherwise(0)).alias("zeros"),
        F.sum(c * rub).alias("r1"),
        F.sum(c * rub * rub).alias("r2"),
        *([F.array_sort(F.collect_list(F.when(present, F.struct("amnt", "cnt")))).alias("sorted")] if together else []),
    )
    if together:
        values = F.flatten(F.transform("sorted", lambda x: F.array_repeat(x["amnt"], x["cnt"].cast("int"))))
        out = stats.withColumn("values", values).withColumns(
            {"median_lo": F.expr("get(values, cast((n - 1) div 2 as int))"), "median_hi": F.expr("get(values, cast(n div 2 as int))")}
        )
    else:
        med = group_medians(counts.filter(present), [KEY], "amnt", count_col="cnt")
        out = stats.join(med.select(KEY, "median_lo", "median_hi"), KEY, "left")
    n = F.col("n")
    nd = n.cast("double")

    def std(s1: str, s2: str):
        m2 = F.col(s2) - F.col(s1) * F.col(s1) / nd
        same = F.col("mx") == F.col("mn")
        return F.when(n >= 2, F.when(same, F.lit(0.0)).otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (nd - 1))))

    lo, hi = F.col("median_lo"), F.col("median_hi")
    zeros = F.col("zeros")
    cols = {
        "amnt_count": n,
        "amnt_mean": F.try_divide(F.col("s1"), nd),
        "amnt_max": F.col("mx"),
        "amnt_min": F.col("mn"),
        "amnt_sum": F.coalesce(F.col("s1"), F.lit(0.0)),
        "amnt_median": (lo + hi) / 2,
        "amnt_std": std("s1", "s2"),
        "amnt_zero_count": zeros,
        "amnt_zero_share": F.try_divide(zeros.cast("double"), nd),
        "amnt_rub_count": n,
        "amnt_rub_mean": F.try_divide(F.col("r1"), nd),
        "amnt_rub_max": descale_amount("mx"),
        "amnt_rub_min": descale_amount("mn"),
        "amnt_rub_sum": F.coalesce(F.col("r1"), F.lit(0.0)),
        "amnt_rub_median": (descale_amount(lo) + descale_amount(hi)) / 2,
        "amnt_rub_std": std("r1", "r2"),
        "amnt_rub_zero_count": zeros,
        "amnt_rub_zero_share": F.try_divide(zeros.cast("double"), nd),
    }
    return out.select(F.col(KEY), *[cols[name].alias(name) for name in AMOUNT_PROFILE_COLUMNS[1:]])
