"""A Merkle manifest of a dataset: one root digest, and for every row a way to check it.

Each row is a leaf.  The leaves of a group form a tree in the order of their key, and
the groups' roots form one more tree.  A parent's digest is the SHA-256 of its
children's digests.  Parents keep a copy of the hash state before each child, so a
changed leaf is carried up by resuming that state with the new digest and the
children to its right; what stands to its left isn't hashed again.

Trees are cut into blocks of :data:`BLOCK` neighbours.  A block is one row, and its
path to the root is joined to it, so tasks stay small however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.expressions import broadcast_if_small
from spendlens.session import checkpointed, ship_package

FAN_OUT = 2
_BLOCK_LEVELS = 8
BLOCK = FAN_OUT**_BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"


@dataclass
class Slot:
    """A child's place in its parent: the hash state before it, and its siblings."""

    state: object
    before: bytes
    after: bytes

    def fold(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.state.copy()
        state.update(child)
        state.update(self.after)
        return state.hexdigest().encode()


def parent(children: list[bytes]) -> tuple[bytes, list[Slot]]:
    """A parent's digest and its slots."""
    state, slots = sha256(), []
    for at, child in enumerate(children):
        slots.append(Slot(state.copy(), b"".join(children[:at]), b"".join(children[at + 1 :])))
        state.update(child)
    return state.hexdigest().encode(), slots


def subtree(nodes: list[bytes], levels: int) -> tuple[bytes, list[list[Slot]]]:
    """The digest above ``nodes`` after ``levels`` levels, and the slots on each node's way there."""
    ways: list[list[Slot]] = [[] for _ in nodes]
    for level in range(levels):
        parents = [parent(nodes[at : at + FAN_OUT]) for at in range(0, len(nodes), FAN_OUT)]
        for leaf, way in enumerate(ways):
            place = leaf // FAN_OUT**level
            way.append(parents[place // FAN_OUT][1][place % FAN_OUT])
        nodes = [digest for digest, _ in parents]
    return nodes[0], ways


def levels_in_block(nodes: int) -> int:
    """Levels that a block of a tree with so many nodes covers."""
    levels = 0
    while levels < _BLOCK_LEVELS and nodes > 1:
        nodes = -(-nodes // FAN_OUT)
        levels += 1
    return levels


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["tree"], r["block"], -(-r["size"] // BLOCK), _root(r).decode()) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist([dict(zip(("tree", "at", "size", "digest"), r)) for r in rows], _NODES)


def _root(block: dict) -> bytes:
    return subtree([m["digest"].encode() for m in block["members"]], levels_in_block(block["size"]))[0]


_NODES = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATHS = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("root", pa.string()), ("path", pa.list_(_STEP))])
_CHECKED = pa.schema(
    [("doc_id", pa.int64()), *((name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))]
)


def _block_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ways = subtree([m["digest"].encode() for m in block["members"]], levels_in_block(block["size"]))[1]
            first = block["block"] * BLOCK
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "tree": block["tree"],
                        "at": first + at,
                        "root": block["root"],
                        "path": [{"before": s.before.decode(), "after": s.after.decode()} for s in way] + block["path"],
                    }
                    for at, way in enumerate(ways)
                ],
                _PATHS,
            )


def _check_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            members = block["members"]
            ways = subtree([m["digest"].encode() for m in members], levels_in_block(block["size"]))[1]
            above = [
                Slot(sha256(step["before"].encode()), step["before"].encode(), step["after"].encode()) for step in block["path"]
            ]
            rows = []
            for member, way in zip(members, ways):
                slots = way + above
                folded = (member["received"] or member["digest"]).encode()
                for slot in slots:
                    folded = slot.fold(folded)
                rows.append(
                    {
                        "doc_id": member["key"],
                        "leaf": member["digest"],
                        "subroot": block["subroot"],
                        "root": block["root"],
                        "proof_sha256": sha256(b"".join(s.before + s.after for s in slots)).hexdigest(),
                        "folded_root": folded.decode(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _CHECKED)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds to each node its place ``at`` in its ``tree`` by ``order``, from 0, and the tree's ``size``.

    Sorted ranges of all nodes are counted, so no tree has to fit in one task.
    """
    placed = checkpointed(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33))
    )
    counts = placed.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    return placed.join(starts, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """One row per block: ``tree, block, size`` and its ``members`` in order."""
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size")
    return checkpointed(grouped.agg(F.array_sort(F.collect_list(F.struct("at", "digest", *more))).alias("members")))


def _parents(blocks: DataFrame) -> DataFrame:
    return blocks.mapInArrow(_block_roots, "tree string, at long, size long, digest string")


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """``tree, at, root`` and the ``path`` to the root for every node; no tree has more than ``largest``."""
    if largest <= 1:
        return nodes.select("tree", "at", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    blocks = _blocks(nodes)
    above = _paths(_parents(blocks), -(-largest // BLOCK)).withColumnRenamed("at", "block")
    return blocks.join(above, ["tree", "block"]).mapInArrow(_block_paths, f"tree string, at long, root string, path {_PATH}")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each written as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def check_rows(
    docs: DataFrame, received: dict[str, str] | None = None, fields: Sequence[str] = FIELDS, group: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """The manifest of ``docs``, and whether each row, as received, still belongs to it.

    ``received`` names for some of ``fields`` a column that holds the value to check,
    such as one read from a copy of the dataset.  Each row's leaf is made again from
    those values and carried up to the root beside its original siblings.

    Returns per row ``doc_id``; its ``leaf``, the ``subroot`` of its group and the
    ``root`` of the dataset; ``proof_sha256``, a digest of all siblings on its way up;
    ``folded_root``, what the row as received gives; and ``verified``.

    Groups are ordered by name, null first.  Rows with equal keys are ordered by their
    leaves, a null key comes first, and repeated rows are leaves of their own.  The
    root of a single row is its leaf.  An empty table gives an empty result, and
    columns that aren't named play no part.
    """
    ship_package(docs.sparkSession)
    received = received or {}
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    leaves = checkpointed(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.col(key).cast("long").alias("key"),
            leaf_digest([F.col(f) for f in fields]).alias("digest"),
            F.when(changed, leaf_digest([F.col(received.get(f, f)) for f in fields])).alias("received"),
        )
    )
    nodes = _numbered(leaves, "key", "digest")
    blocks = _blocks(nodes, "key", "received")
    above = checkpointed(_paths(_parents(blocks), -(-_largest(nodes) // BLOCK)))
    groups = above.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = checkpointed(_numbered(groups, "name"))
    top = _paths(tops, _largest(tops)).join(tops.select("at", "name"), "at")
    top = top.select(F.col("name").alias("tree"), "root", F.col("path").alias("top_path"))
    ways = above.withColumnsRenamed({"at": "block", "root": "subroot"}).join(broadcast_if_small(top), "tree")
    ways = ways.select("tree", "block", "subroot", "root", F.concat("path", "top_path").alias("path"))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = blocks.join(ways, ["tree", "block"]).mapInArrow(_check_blocks, schema)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
