"""Exact deduplication: one document stays of each group of identical texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpointed


def content_key(text: Column) -> Column:
    """128-bit digest of a text."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, keep: str = "smallest", key: Callable[[Column], Column] = content_key) -> DataFrame:
    """The group of every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows are grouped by a 128-bit content key and, inside a key, by the text
    itself, so texts that merely share a key stay apart.  Copies collapse in the
    map tasks: a text held by a third of all rows is shuffled once per task.
    ``keep`` says which id of a group stays, ``smallest`` or ``largest``.

    A null text counts as empty.  A null ``doc_id`` stays only where no copy has
    an id.  Every row counts towards ``group_size`` and gets a row, repeated rows
    too; repeats of the row that stays are all marked kept.  An empty table gives
    an empty result, and other columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key(F.col("text")))
    texts = rows.groupBy("key", "text").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    keys = checkpointed(
        texts.groupBy("key").agg(
            F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        )
    )
    hashed = rows.withColumn("text_sha256", F.sha2("text", 256))
    grouped = hashed.drop("text").join(keys.filter("texts = 1").drop("texts"), "key")
    clashes = keys.filter("texts > 1").select("key")
    if not clashes.isEmpty():
        apart = hashed.join(clashes, "key", "left_semi").join(texts, ["key", "text"]).drop("text")
        grouped = grouped.unionByName(apart)
    return grouped.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents without their exact copies, all columns kept.

    A row stays if its group keeps both its id and its text.  Of rows that repeat
    both one stays.  See :func:`exact_groups` for nulls.
    """
    stays = exact_groups(docs, keep).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.withColumn("_text_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = rows["doc_id"].eqNullSafe(stays["_id"]) & (rows["_text_digest"] == stays["_digest"])
    return rows.join(stays, same, "left_semi").dropDuplicates(["doc_id", "_text_digest"]).drop("_text_digest")
