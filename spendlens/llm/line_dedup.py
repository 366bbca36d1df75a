"""Removing lines that repeat across documents, with a growing store of seen lines."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.expressions import computed_once
from spendlens.session import work_dir

MIN_CHARS = 10
_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_SPACE))
    # lower() also changes letters beyond A-Z; on pure ASCII text it is the same and faster.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


class LineRuns:
    """Sorted runs of line hashes with the document that first held each line.

    Every batch adds one run.  When a level has ``fanout`` runs they are merged
    into one run of the next level, so a store of N batches has about log(N)
    runs and each hash is rewritten about log(N) times.  Runs are bucketed and
    sorted by hash: a new batch is merge-joined to them without shuffling them.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, fanout: int = 4):
        self.spark, self.folder, self.buckets, self.fanout = spark, folder, buckets, fanout
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def owners(self) -> DataFrame | None:
        """Every line hash seen so far with its first document."""
        runs = self.runs()
        if not runs:
            return None
        out = runs[0]
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex[:12]}"
        (
            hashes.repartition(self.buckets, *_KEY)
            .write.bucketBy(self.buckets, *_KEY)
            .sortBy(*_KEY)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        return name

    def add(self, first_holders: DataFrame) -> None:
        """Adds the hashes that no run holds yet as a new run, then compacts."""
        fresh = first_holders
        for run in self.runs():
            fresh = fresh.join(run.select(*_KEY).hint("merge"), _KEY, "left_anti")
        self._place(0, self._write(fresh))

    def _place(self, level: int, name: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            merged = self.spark.table(self.levels[level][0])
            for other in self.levels[level][1:]:
                merged = merged.unionByName(self.spark.table(other))
            self.levels[level] = []
            self._place(level + 1, self._write(merged))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The lines that can be dropped: hash, document and place."""
    lines = docs.select("doc_id", "text_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keyed = lines.filter("doc_id is not null").withColumn("key", line_key(F.col("line")))
    return keyed.filter(F.char_length("key") >= min_chars).select(
        "doc_id", "text_id", "place", F.xxhash64(F.lit(1), "key").alias("key_a"), F.xxhash64(F.lit(2), "key").alias("key_b")
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The lines joined again, but for those at the ascending places ``dropped``."""

    def stretches(pair: Column) -> Column:
        # The kept lines are the stretches between dropped ones; each line is copied once.
        def stretch(i: Column) -> Column:
            begin = F.when(i == 0, 0).otherwise(F.get(pair["dropped"], i - 1) + 1)
            end = F.coalesce(F.get(pair["dropped"], i), F.size(pair["lines"]))
            return F.slice(pair["lines"], begin + 1, end - begin)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(pair["dropped"])), stretch))

    return F.array_join(computed_once(F.struct(lines.alias("lines"), dropped.alias("dropped")), stretches), "\n")


def drop_repeated_lines(docs: DataFrame, batches: int = 4, fanout: int = 3, min_chars: int = MIN_CHARS) -> DataFrame:
    """Texts without the lines that an earlier document holds.

    Returns ``doc_id, kept_text, n_lines, n_dropped``.  Lines are compared by
    :func:`line_key`; keys under ``min_chars`` characters always stay.  Of the
    rest, the document with the smallest id keeps its lines and all others lose
    theirs.  Documents are taken in ``batches`` ranges of ascending id, as a
    growing corpus would deliver them.

    A null text is one empty line.  A document without id loses nothing and
    claims nothing.  Rows that repeat an id are versions of one document and do
    not take lines from each other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    cuts = sorted(set(rows.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)))
    edges = [None, *cuts, None]
    folder = work_dir(spark, "line-runs")
    runs = LineRuns(spark, folder, int(spark.conf.get("spark.sql.shuffle.partitions")), fanout)
    for low, high in zip(edges[:-1], edges[1:]):
        batch = rows
        if low is not None:
            batch = batch.filter(F.col("doc_id") > int(low))
        if high is not None:
            batch = batch.filter(F.col("doc_id") <= int(high))
        runs.add(_lines(batch, min_chars).groupBy(*_KEY).agg(F.min("doc_id").alias("owner")))

    lines = _lines(rows, min_chars).join(runs.owners(), _KEY).filter("doc_id > owner")
    dropped = lines.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
    joined = rows.join(dropped, ["doc_id", "text_id"], "left")
    split = F.split("text", "\n", -1)
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(split, F.col("dropped"))).alias("kept_text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
