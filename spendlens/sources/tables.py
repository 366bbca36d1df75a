"""Reading the input tables of a delivery folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.schema import APPLICATION_SCHEMA, MODEL_SCORE_SCHEMA, TRANSACTION_SCHEMA

DECLARED = {
    "transactions": TRANSACTION_SCHEMA,
    "applications": APPLICATION_SCHEMA,
    "model_scores": MODEL_SCORE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    pairs = [(f.name, f.dataType) for f in actual.fields]
    return pairs == [(f.name, f.dataType) for f in declared.fields]


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Fails when the columns or their types differ from the declared schema."""
    if not _same_fields(df.schema, declared):
        raise ValueError(f"{what}: schema {df.schema.simpleString()} differs from {declared.simpleString()}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one table of a folder; declared tables are checked against their schema."""
    df = spark.read.parquet(table_path(folder, name))
    if name in DECLARED:
        check_schema(df, DECLARED[name], name)
    return df


def read_files(spark: SparkSession, paths: list[str], declared: T.StructType, what: str) -> DataFrame:
    """Reads Parquet files that must all carry the declared schema."""
    for p in paths:
        check_schema(spark.read.parquet(p), declared, f"{what} {p}")
    return spark.read.schema(declared).parquet(*paths)


def read_applications_csv(spark: SparkSession, path: str) -> DataFrame:
    """The application list from CSV files with a header: ``app_id``, ``product`` and,
    when labelled, ``flag``.

    Columns are found by their exact names in each file's own header, so files may
    order them differently.  A file without ``flag`` gives NULL flags; one without
    another column fails.
    """
    # The first line of a file opens its first block.
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
    )
    headers = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    alike = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    out = spark.createDataFrame([], APPLICATION_SCHEMA)
    for group in alike:
        raw = spark.read.option("header", True).csv([unquote(f) for f in group.files])  # as file names are URL-encoded
        names = raw.columns
        missing = {"app_id", "product"} - set(names)
        if missing:
            raise ValueError(f"{group.files[0]}: no column {sorted(missing)}")
        placed = raw.toDF(*[f"_{i}" for i in range(len(names))])
        cols = [F.col(f"_{names.index(f.name)}") if f.name in names else F.lit(None) for f in APPLICATION_SCHEMA.fields]
        out = out.unionByName(placed.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(cols, APPLICATION_SCHEMA.fields)]))
    return out
