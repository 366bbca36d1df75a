"""Runnable corpus jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    byte_pairs,
    exact_dedup,
    filter_audit,
    html_extraction,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    toxicity,
)
from spendlens.sources.tables import read_table


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 1024 tokens; one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def mix_corpus_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are read how often, and in what order, when small sources are
    repeated up to four times."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), max_repeats=4.0)
    return mixed.select("doc_id", "source", "mix_tokens", "mix_pass", "mix_order")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines other documents held before, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts of every document; the newest document stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"), keep="largest")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of four in five."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75 % alike."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    return html_extraction.extract_main_text(read_table(spark, folder, "pages"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return byte_pairs.token_digests(read_table(spark, folder, "documents"))


def audit_quality_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
