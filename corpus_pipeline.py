"""Prepares a text corpus for training: cleans, deduplicates, mixes and packs it.

Every stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept and returns what it keeps.  All but the last return the columns of
``documents``.  ``folder`` holds further tables, such as the toxicity labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from spendlens.session import work_dir
from spendlens.sources.tables import read_table

MAX_REPEATS = 2.0


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the labels, does not call toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts, that with the smallest id."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once; those of small sources up to ``MAX_REPEATS`` times."""
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored and read again by the next stage."""
    stored = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{stored}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
