"""Validation of delivered transactions and applications, and delivery reports.

Rows collapse to distinct rows with their copy count first; rules and conflicts
are decided on distinct rows, and counts of copies carry through.  Rows move by
application and transaction number, so a hot application spreads over all reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.schema import CODED_CHANNELS, SEQUENCE_CHANNELS, TRANSACTION_COLUMNS

KEY = "app_id"
ORDER = "transaction_number"
PRODUCT_RANGE = (0, 5)


def collect_cardinalities(embedding_sizes: DataFrame) -> dict[str, int]:
    """Largest valid code per feature; the table has one row per feature."""
    return {r.feature: int(r.cardinality) for r in embedding_sizes.select("feature", "cardinality").collect()}


def row_reasons(cardinality: dict[str, int]) -> F.Column:
    """Reasons a single transaction row is invalid, as an array (empty when valid)."""
    checks = [
        (F.col(KEY).isNull(), "app_id is null"),
        (F.col(ORDER).isNull(), "transaction_number is null"),
        (F.col(ORDER) < 1, "transaction_number below 1"),
        (F.col("days_before") < 0, "days_before below 0"),
        (F.col("hour_diff") < -1, "hour_diff below -1"),
        (F.col("amnt") < 0, "amnt below 0"),
    ]
    for c in CODED_CHANNELS:
        checks.append(((F.col(c) < 0) | (F.col(c) > F.lit(cardinality[c])), f"{c} outside 0..{cardinality[c]}"))
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]))


def check_transactions(transactions: DataFrame, cardinality: dict[str, int]) -> DataFrame:
    """Distinct transaction rows with ``copies`` and ``reasons``.

    Rows that share ``(app_id, transaction_number)`` but differ elsewhere all
    get the reason ``conflicting rows``.  A valid row has no reasons.
    """
    distinct = transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    same_key = Window.partitionBy(KEY, ORDER)
    variants = F.count(F.lit(1)).over(same_key)
    conflict = F.when(F.col(KEY).isNotNull() & F.col(ORDER).isNotNull() & (variants > 1), F.lit("conflicting rows"))
    return distinct.withColumn("reasons", F.array_compact(F.concat(row_reasons(cardinality), F.array(conflict))))


def check_deliveries(transactions: DataFrame, cardinality: dict[str, int]) -> DataFrame:
    """:func:`check_transactions` for whole tables: rows are brought together by key once,
    after which neither repeats nor conflicts move them again."""
    return check_transactions(transactions.repartition(KEY, ORDER), cardinality)


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") == 0).select(*TRANSACTION_COLUMNS)


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0).select(*TRANSACTION_COLUMNS, "copies", F.array_join("reasons", "; ").alias("reason"))


def ingest_report(checked: DataFrame) -> DataFrame:
    """Rows read, repeats removed and rows quarantined (copies included), as one row."""
    return checked.agg(
        F.sum("copies").alias("rows_read"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats_removed"),
        F.coalesce(F.sum(F.when(F.size("reasons") > 0, F.col("copies"))), F.lit(0)).alias("rows_quarantined"),
        F.count_if(F.size("reasons") == 0).alias("rows_clean"),
    )


def check_applications(applications: DataFrame) -> DataFrame:
    """Distinct application rows with ``reasons``; product outside 0..5 or a flag
    other than 0, 1 or NULL is invalid."""
    lo, hi = PRODUCT_RANGE
    distinct = applications.select(KEY, "product", "flag").groupBy(KEY, "product", "flag").agg(F.count(F.lit(1)).alias("copies"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col(KEY).isNull(), F.lit("app_id is null")),
            F.when(F.col("product").isNull() | (F.col("product") < lo) | (F.col("product") > hi), F.lit(f"product outside {lo}..{hi}")),
            F.when(F.col("flag").isNotNull() & ~F.col("flag").isin(0, 1), F.lit("flag not 0, 1 or null")),
        )
    )
    return distinct.withColumn("reasons", reasons)


def unique_applications(checked: DataFrame) -> DataFrame:
    """One row per valid application; two different rows of one app_id fail the job, valid or not."""
    grouped = (
        checked.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.first("product").alias("product"),
            F.first("flag").alias("flag"),
            F.max(F.size("reasons")).alias("problems"),
        )
        .filter((F.col("variants") > 1) | (F.col("problems") == 0))
    )
    message = F.concat(F.lit("conflicting application rows for app_id "), F.col(KEY).cast("string"))
    return grouped.select(
        KEY,
        F.when(F.col("variants") > 1, F.raise_error(message)).otherwise(F.col("product")).cast("int").alias("product"),
        F.col("flag").cast("int").alias("flag"),
    )


def transaction_quality_report(transactions: DataFrame, cardinality: dict[str, int], applications: DataFrame) -> DataFrame:
    """Per application: rows, repeats, conflicting transaction numbers, NULL cells,
    NaN amounts, rows that ingest would quarantine, missing numbers and listing."""
    checked = check_deliveries(transactions, cardinality)
    null_cells = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in SEQUENCE_CHANNELS), F.lit(0))
    per_key = checked.groupBy(KEY, ORDER).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("copies") * null_cells).alias("null_cells"),
        F.sum(F.when(F.isnan("amnt"), F.col("copies")).otherwise(0)).alias("nan_amnt"),
        F.sum(F.when(F.size("reasons") > 0, F.col("copies")).otherwise(0)).alias("invalid"),
    )
    per_app = per_key.groupBy(KEY).agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("variants")).alias("repeated"),
        F.count_if(F.col("variants") > 1).alias("conflicting"),
        F.sum("null_cells").alias("null_cells"),
        F.sum("nan_amnt").alias("nan_amnt"),
        F.sum("invalid").alias("invalid"),
        (F.max(ORDER) - F.count(ORDER)).alias("gaps"),
    )
    listed = applications.select(KEY).distinct().withColumn("listed", F.lit(True))
    return per_app.join(listed, KEY, "left").select(
        KEY,
        F.col("rows").cast("long"),
        F.col("repeated").cast("long"),
        F.col("conflicting").cast("long"),
        F.col("null_cells").cast("long"),
        F.col("nan_amnt").cast("long"),
        F.col("invalid").cast("long"),
        F.col("gaps").cast("long"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
