"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression that another one repeats for every array element would
    otherwise be computed anew for each of them.
    """
    return F.transform(F.array(value), use)[0]


def broadcast_if_small(side: DataFrame, rows: int = 100_000) -> DataFrame:
    """Marks a stored table of short rows for broadcasting if it has at most ``rows``; else it is shuffled."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
