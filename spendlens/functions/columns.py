"""Column expressions: amount scaling, binning, padding and row means.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import AMOUNT_SCALE


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that aggregates skip it like pandas does."""
    x = col_of(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def descale_amount(c: Column | str) -> Column:
    """The amount before scaling: exp(AMOUNT_SCALE * amnt) - 1."""
    return F.exp(F.lit(AMOUNT_SCALE) * col_of(c)) - F.lit(1.0)


def digitize(c: Column | str, edges: Sequence[float]) -> Column:
    """Number of ascending edges that are <= the value, from 0 to len(edges).

    A value on an edge goes to the upper bin; NULL and NaN go to the last bin.
    """
    x = col_of(c).cast("double")
    count = F.lit(0)
    for e in edges:
        count = count + F.when(x >= F.lit(float(e)), 1).otherwise(0)
    return F.when(x.isNull() | F.isnan(x), F.lit(len(edges))).otherwise(count).cast("int")


def pad_right(arr: Column | str, length: Column | str | int, fill: int = 0) -> Column:
    """Pads an array on the right with ``fill`` up to ``length``; never truncates."""
    a = col_of(arr)
    n = F.lit(length) if isinstance(length, int) else col_of(length)
    missing = F.greatest(n - F.size(a), F.lit(0))
    return F.concat(a, F.array_repeat(F.lit(fill), missing))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean across columns, skipping NULLs; NULL when all are NULL."""
    xs = [col_of(c) for c in cols]
    total = sum((F.coalesce(x.cast("double"), F.lit(0.0)) for x in xs), F.lit(0.0))
    present = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in xs), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def unpivot_features(id_cols: Sequence[str], features: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """An array of ``(feature, value, *extra)`` structs, one per feature, for ``inline``."""
    return F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value"), *[F.col(e) for e in extra])
            for f in features
        ]
    )
