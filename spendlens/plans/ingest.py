"""Ingest jobs: validated transaction and application tables with quarantine.

Each job writes the checked rows once, partitioned by ``status`` (``clean`` or
``quarantine``), so the clean table and the quarantine table come from a single
pass over the input; the returned report and table read the written files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import quality
from spendlens.schema import APPLICATION_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from spendlens.sources.tables import read_files


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def ingest_transactions(spark: SparkSession, paths: list[str], embedding_sizes: DataFrame, out: str) -> IngestResult:
    """Reads transaction files with the declared schema (a different schema fails),
    writes distinct valid rows to ``{out}/status=clean`` and invalid rows with
    their reasons to ``{out}/status=quarantine``, and the numbers of rows read, removed
    and quarantined to ``{out}/_report``."""
    tx = read_files(spark, paths, TRANSACTION_SCHEMA, "transactions")
    checked = quality.check_deliveries(tx, quality.collect_cardinalities(embedding_sizes))
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("reason", F.array_join("reasons", "; ")).withColumn("status", status).drop("reasons").write.mode(
        "overwrite"
    ).partitionBy("status").parquet(out)
    written = spark.read.parquet(out)
    clean = written.filter(F.col("status") == "clean").select(*TRANSACTION_COLUMNS)
    quarantine = written.filter(F.col("status") == "quarantine").select(*TRANSACTION_COLUMNS, "copies", "reason")
    report = written.agg(
        F.sum("copies").alias("rows_read"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats_removed"),
        F.coalesce(F.sum(F.when(F.col("status") == "quarantine", F.col("copies"))), F.lit(0)).alias("rows_quarantined"),
        F.count_if(F.col("status") == "clean").alias("rows_clean"),
    )
    report.write.parquet(f"{out}/_report")  # readers of the table skip this folder
    return IngestResult(clean, quarantine, spark.read.parquet(f"{out}/_report"))


def ingest_applications(spark: SparkSession, paths: list[str], out: str) -> IngestResult:
    """Writes one row per valid application to ``{out}/applications`` and invalid
    rows to ``{out}/quarantine``; conflicting valid rows of one app_id fail."""
    apps = read_files(spark, paths, APPLICATION_SCHEMA, "applications")
    checked = quality.check_applications(apps)
    checked.filter(F.size("reasons") > 0).select("app_id", "product", "flag", "copies", F.array_join("reasons", "; ").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    quality.unique_applications(checked).write.mode("overwrite").parquet(f"{out}/applications")
    clean = spark.read.parquet(f"{out}/applications")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    report = clean.agg(F.lit("applications").alias("metric"), F.count(F.lit(1)).alias("value")).unionByName(
        quarantine.agg(F.lit("quarantined").alias("metric"), F.count(F.lit(1)).alias("value"))
    )
    return IngestResult(clean, quarantine, report)
