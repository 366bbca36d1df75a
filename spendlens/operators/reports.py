"""Application-level reports that combine transaction features with the application list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import descale_amount, missing_as_null
from spendlens.operators.features import category_mode

KEY = "app_id"


def distinct_applications(applications: DataFrame) -> DataFrame:
    """The application list with exact repeated rows counted once."""
    return applications.select(KEY, "product", "flag").distinct()


def apps_with_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(KEY).distinct()


def spending_profile(transactions: DataFrame, applications: DataFrame) -> DataFrame:
    """Spending profile and favourite merchant code per application with transactions,
    with the product and label where the application is listed."""
    amnt = missing_as_null("amnt")
    basics = transactions.groupBy(KEY).agg(
        F.count(amnt).alias("amnt_count"),
        F.avg(descale_amount(amnt)).alias("amnt_rub_mean"),
        F.try_divide(F.count_if(amnt == 0).cast("double"), F.count(amnt).cast("double")).alias("amnt_zero_share"),
    )
    mcc = category_mode(transactions, ["mcc"]).select(
        KEY, F.col("most_pop").alias("mcc_most_pop"), F.col("most_pop_share").alias("mcc_most_pop_share")
    )
    apps = distinct_applications(applications)
    return (
        basics.join(mcc, KEY, "left")
        .join(apps, KEY, "left")
        .select(KEY, "product", "flag", "amnt_count", "amnt_rub_mean", "amnt_zero_share", "mcc_most_pop", "mcc_most_pop_share")
    )


def product_label_rates(applications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per credit product: applications, labelled ones, defaults, default rate and
    applications with at least one transaction."""
    apps = distinct_applications(applications)
    active = apps_with_transactions(transactions).withColumn("_active", F.lit(True))
    joined = apps.join(active, KEY, "left")
    return joined.groupBy("product").agg(
        F.count_distinct(KEY).alias("apps"),
        F.count_distinct(F.when(F.col("flag").isNotNull(), F.col(KEY))).alias("labelled"),
        F.count_distinct(F.when(F.col("flag") == 1, F.col(KEY))).alias("positives"),
        F.try_divide(
            F.count_distinct(F.when(F.col("flag") == 1, F.col(KEY))).cast("double"),
            F.count_distinct(F.when(F.col("flag").isNotNull(), F.col(KEY))).cast("double"),
        ).alias("rate"),
        F.count_distinct(F.when(F.col("_active"), F.col(KEY))).alias("with_transactions"),
    )


def label_rate_by_favourite_mcc(transactions: DataFrame, applications: DataFrame) -> DataFrame:
    """Default rate of labelled applications with transactions, grouped by their
    most frequent merchant code (a NULL mode is its own group)."""
    labelled = distinct_applications(applications).filter(F.col("flag").isNotNull()).select(KEY, "flag")
    modes = category_mode(transactions, ["mcc"]).select(KEY, F.col("most_pop").alias("mcc_most_pop"))
    joined = labelled.join(modes, KEY, "inner")
    return joined.groupBy("mcc_most_pop").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_if(F.col("flag") == 1).alias("positives"),
        (F.count_if(F.col("flag") == 1) / F.count(F.lit(1))).alias("rate"),
    )
