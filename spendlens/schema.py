"""Names, orders and declared schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Scale of the log amount: amnt = ln(1 + amount) / AMOUNT_SCALE.
AMOUNT_SCALE = 17.8209

# The 18 sequence channels in channel order (position = channel number).
SEQUENCE_CHANNELS = [
    "currency", "operation_kind", "card_type", "operation_type", "operation_type_group",
    "ecommerce_flag", "payment_system", "income_flag", "mcc", "country", "city",
    "mcc_category", "day_of_week", "hour", "weekofyear", "amnt", "days_before", "hour_diff",
]

# Dense channels that the sequence jobs replace by bin numbers.
DENSE_CHANNELS = ["amnt", "days_before", "hour_diff"]

# Coded features that get a mode and a mode share, in feature-table order.
MODE_FEATURES = [
    "currency", "operation_kind", "card_type", "operation_type", "operation_type_group",
    "ecommerce_flag", "payment_system", "mcc", "city", "mcc_category", "day_of_week",
    "hour", "weekofyear",
]

# Coded features with an amount pivot: all mode features except weekofyear.
PIVOT_FEATURES = MODE_FEATURES[:-1]

# Coded features with an exact distinct count.
DISTINCT_FEATURES = ["card_type", "mcc", "mcc_category", "hour", "weekofyear"]

# Integer-coded channels checked against their cardinality on ingest.
CODED_CHANNELS = [c for c in SEQUENCE_CHANNELS if c not in DENSE_CHANNELS]

# Statistic suffixes of the amount profile and the time-gap profile, in output order.
AMOUNT_STATS = ["count", "mean", "max", "min", "sum", "median", "std", "zero_count", "zero_share"]
GAP_STATS = ["mean", "max", "min", "sum", "median", "std"]
AMOUNT_COLUMNS = ["amnt", "amnt_rub"]
GAP_COLUMNS = ["hour_diff", "days_before"]

# Order in which de-scaled amount columns follow the allow-list in the feature table.
RUB_ORDER = [
    "amnt_rub_count", "amnt_rub_mean", "amnt_rub_max", "amnt_rub_min", "amnt_rub_sum",
    "amnt_rub_zero_count", "amnt_rub_median", "amnt_rub_std", "amnt_rub_zero_share",
]

BOOSTED_MODELS = ["sol_9", "sol_10", "sol_12", "sol_13"]
RECURRENT_MODELS = ["nn_mod1", "nn_mod2", "nn_mod3"]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("transaction_number", T.LongType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in SEQUENCE_CHANNELS[:15]]
    + [
        T.StructField("amnt", T.DoubleType()),
        T.StructField("days_before", T.IntegerType()),
        T.StructField("hour_diff", T.IntegerType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("product", T.IntegerType()),
        T.StructField("flag", T.IntegerType()),
    ]
)

MODEL_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

AMOUNT_PROFILE_COLUMNS = ["app_id"] + [f"{c}_{s}" for c in AMOUNT_COLUMNS for s in AMOUNT_STATS]
GAP_PROFILE_COLUMNS = ["app_id"] + [f"{c}_{s}" for c in GAP_COLUMNS for s in GAP_STATS]
