"""Why the supplied boosted models rate an application as risky.

The models are compared with themselves: how much lower would the application's risk
be if one of its features had the value of a typical applicant?
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import missing_as_null
from spendlens.operators.models import plain_trees
from spendlens.operators.positions import group_medians
from spendlens.plans.scoring import KEY, boosted_model_table
from spendlens.schema import BOOSTED_MODELS
from spendlens.session import ship_package

SCHEMA = "app_id long, reason int, column_name string, value double, effect double"


def typical_values(table: DataFrame, columns: dict[str, bool]) -> dict[str, float]:
    """The value of each column (name to whether it is categorical) in a typical row.

    That is the most frequent code, the smallest among ties, or the lower median of
    other columns.  NULL and NaN don't count; a column without values is left out.
    """
    def counts(categorical: bool) -> DataFrame | None:
        names = [n for n, c in columns.items() if c == categorical]
        if not names:
            return None
        cells = [F.struct(F.lit(n).alias("column_name"), missing_as_null(F.col(f"`{n}`").cast("double")).alias("value")) for n in names]
        return table.select(F.inline(F.array(*cells))).filter("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("cnt"))

    typical = {}
    codes, numbers = counts(True), counts(False)
    if codes is not None:
        commonest = F.max_by("value", F.struct("cnt", (-F.col("value")).alias("least"))).alias("value")
        typical |= {r.column_name: r.value for r in codes.groupBy("column_name").agg(commonest).collect()}
    if numbers is not None:
        typical |= {r.column_name: r.median_lo for r in group_medians(numbers, ["column_name"], "value").collect()}
    return typical


def tree_effects(x: np.ndarray, typical: np.ndarray, trees: Sequence[tuple[list[tuple[int, float, bool]], np.ndarray]]) -> np.ndarray:
    """For each row and column of ``x``, by how much the sum of all trees' leaves would
    fall if only this column had its typical value.  NaN is a missing value."""
    def holds(values, border: float, categorical: bool):
        return values == border if categorical else values > border

    effects = np.zeros(x.shape)
    for conditions, leaves in trees:
        bits = [holds(x[:, at], border, categorical).astype(np.int64) << i for i, (at, border, categorical) in enumerate(conditions)]
        leaf = sum(bits, np.zeros(len(x), dtype=np.int64))
        for column in {at for at, _, _ in conditions}:
            changed = leaf.copy()
            for i, (at, border, categorical) in enumerate(conditions):
                if at == column:
                    changed += (int(holds(typical[at], border, categorical)) << i) - bits[i]
            effects[:, column] += leaves[leaf] - leaves[changed]
    return effects


def explain_boosted_scores(
    transactions: DataFrame,
    applications: DataFrame,
    feature_lists: DataFrame,
    boosted_trees: DataFrame,
    reasons: int = 5,
    model_names: Sequence[str] = BOOSTED_MODELS,
) -> DataFrame:
    """The features that raise each application's risk most: ``app_id, reason,
    column_name, value, effect``.

    The risk is the sum of the models' scores before the logistic function.  ``effect``
    is how much of it goes away if this feature alone becomes typical of all scored
    applications, to 6 decimals.  Up to ``reasons`` features with an effect above 0 are
    numbered from the greatest, equal ones by name; an application without any has no row.
    """
    table, lists = boosted_model_table(transactions, applications, feature_lists, model_names, legacy_labels=True)
    rows = boosted_trees.orderBy("model", "tree").collect()  # a model's size does not depend on the data scored
    split_on = {c for t in rows if t.model in lists for c in t.split_columns}
    names = sorted(split_on)  # so that equal effects stay in the order of names
    place = {n: i for i, n in enumerate(names)}
    trees = [tree for m in model_names for tree in plain_trees([t for t in rows if t.model == m], lists[m], place)]
    marked = {n for columns in lists.values() for n, categorical in columns if categorical}
    found = typical_values(table, {n: n in marked for n in names})
    typical = np.array([found.get(n, np.nan) for n in names])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.empty((batch.num_rows, len(names)))
            for i in range(len(names)):
                x[:, i] = batch.column(i + 1).to_numpy(zero_copy_only=False)
            effects = np.round(tree_effects(x, typical, trees), 6)
            best = np.argsort(-effects, axis=1, kind="stable")[:, :reasons]
            row, rank = np.nonzero(np.take_along_axis(effects, best, axis=1) > 0)
            column = best[row, rank]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array((rank + 1).astype(np.int32)),
                    pa.array([names[c] for c in column], pa.string()),
                    pa.array(x[row, column], from_pandas=True),
                    pa.array(effects[row, column]),
                ],
                ["app_id", "reason", "column_name", "value", "effect"],
            )

    ship_package(table.sparkSession)
    return table.select(KEY, *[F.col(f"`{n}`").cast("double").alias(n) for n in names]).mapInArrow(explain, SCHEMA)
