"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of half keys, ``SIDE`` each, stand for ``SIDE ** 2`` tables: the
key of table (i, j) joins half key i of the first collection and half key j of the
second.  So the chance to find a pair is that of many tables, while only about a
square root of their hashes is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.words import mix, seeds, shingle_sets
from spendlens.session import checkpointed, ship_package

SIMILARITY = 75  # per cent
SIDE = 16
HALF_HASHES = 3
SKETCH_HASHES = 384
#: A pair at the wanted similarity falls below this estimate less than once in 1,000 times.
PLAUSIBLE = 0.68
BLOCK = 512
_ROWS = 400


def _least(sets: list[np.ndarray], n: int, seed: int) -> np.ndarray:
    """The smallest value of each of ``n`` hash functions over each set; 0 for an empty one."""
    flips, factors = seeds(n, 2 * seed), seeds(n, 2 * seed + 1)
    out = np.zeros((len(sets), n), dtype=np.uint64)
    sizes = np.array([len(s) for s in sets])
    some = np.flatnonzero(sizes)
    if len(some):
        flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[some]
        for k in range(n):
            out[some, k] = np.minimum.reduceat((flat ^ flips[k]) * factors[k], starts)
    return out


def _half_keys(sets: list[np.ndarray], collection: int) -> np.ndarray:
    least = _least(sets, SIDE * HALF_HASHES, collection)
    halves = np.zeros((len(sets), SIDE), dtype=np.uint64)
    for k in range(HALF_HASHES):
        halves = mix(halves * np.uint64(31) + least[:, k::HALF_HASHES])
    return mix(halves + np.arange(SIDE, dtype=np.uint64))  # a half key belongs to its place


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each shingle set, and its half keys of the first collection."""
    flips, factors = seeds(2, 101), seeds(2, 102)
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            sets = list(shingle_sets(batch.column(1)))
            digests = [[int(mix(s * f + x).sum(dtype=np.uint64)) - 2**63 for s in sets] for f, x in zip(factors, flips)]
            halves = _half_keys(sets, 1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *[pa.array(d, pa.int64()) for d in digests],
                    pa.array(list(halves), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "first_halves"],
            )


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full shingle sets with their half keys of both collections and a sketch for estimates."""
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            sets = list(shingle_sets(batch.column(1)))
            halves = np.hstack([_half_keys(sets, 1), _half_keys(sets, 2)])
            sketch = (mix(_least(sets, SKETCH_HASHES, 3)) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([h.tobytes() + s.tobytes() for h, s in zip(halves, sketch)], pa.binary()),
                ],
                ["doc_id", "shingles", "sketch"],
            )


def _similarities(key: int, blocks: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Estimated similarity of all pairs that share a table, else 0.

    A pair counts only in the group of its first common half key, and in a group of two
    blocks only across them, so no pair comes from two groups.
    """
    rows = np.frombuffer(b"".join(sketches), dtype=np.uint8).reshape(len(sketches), -1)
    halves = np.ascontiguousarray(rows[:, : 16 * SIDE]).view(np.int64)
    first = np.zeros((len(rows), len(rows)), dtype=np.int64)
    together = np.zeros(first.shape, dtype=bool)
    for place in reversed(range(SIDE)):
        half = halves[:, place]
        first = np.where(half[:, None] == half, half, first)
        half = halves[:, SIDE + place]
        together |= half[:, None] == half
    together &= first == key
    if (blocks != blocks[0]).any():
        together &= blocks[:, None] != blocks
    if not together.any():
        return together.astype(np.float32)
    same = np.zeros(together.shape, dtype=np.uint16)
    for column in rows[:, 16 * SIDE :].T:
        same += column[:, None] == column
    return np.where(together, same / np.float32(SKETCH_HASHES), 0)


def _forest(alike: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the plausible pairs that prefers similar ones."""
    n = len(alike)
    best, source, out = np.full(n, -1.0), np.full(n, -1), []
    left = np.ones(n, dtype=bool)
    for _ in range(n):
        at = int(np.argmax(np.where(left, best, -2.0)))
        if best[at] >= PLAUSIBLE:
            out.append((source[at], at))
        left[at] = False
        closer = left & (alike[at] > best)
        best[closer], source[closer] = alike[at][closer], at
    return out


def _group_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to confirm from rows sorted by ``group``.

    Before components are known (null) a spanning forest of each group is enough;
    afterwards every plausible pair across components.
    """
    held: list[pa.RecordBatch] = []

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        groups = rows["group"].to_numpy()
        ids, keys, blocks = (rows[c].to_numpy() for c in ("doc_id", "key", "block"))
        sketches = rows["sketch"].to_pylist()
        known = rows["component"].null_count == 0
        component = rows["component"].to_numpy() if known else None
        cuts = np.flatnonzero(np.diff(groups)) + 1
        left, right = [], []
        for a, b in zip([0, *cuts], [*cuts, len(groups)]):
            if b - a < 2 or known and (component[a:b] == component[a]).all():
                continue
            alike = _similarities(keys[a], blocks[a:b], sketches[a:b])
            if known:
                across = np.triu((alike >= PLAUSIBLE) & (component[a:b, None] != component[a:b]), 1)
                found = np.argwhere(across)
            else:
                found = np.array(_forest(alike), dtype=np.int64).reshape(-1, 2)
            left.append(ids[a:b][found[:, 0]])
            right.append(ids[a:b][found[:, 1]])
        u, v = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(u, v)), pa.array(np.minimum(u, v))], ["u", "v"])

    for batch in batches:
        if not batch.num_rows:
            continue
        # A group may go on in the next batch, so its last one waits.
        last = batch.column("group")[batch.num_rows - 1].as_py()
        groups = batch.column("group").to_numpy()
        cut = int(np.searchsorted(groups, last))
        if held and (cut or held[-1].column("group")[0].as_py() != last):
            yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield pairs(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield pairs(pa.Table.from_batches(held))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def _blocked(members: DataFrame) -> DataFrame:
    """Cuts groups above ``BLOCK`` into blocks and gives every two blocks a group of their own."""
    sized = members.join(members.groupBy("key").agg(F.count("*").alias("size")), "key").filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64(F.lit(3), "doc_id"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    return sized.select("doc_id", "key", block.alias("block"), F.explode(meets).alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar texts.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75.  Returns ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links) and ``kept``, whether the
    document is that one.

    Equal sets count as one from the start, so a text copied over a third of all
    rows is handled once.  Sets meet in table buckets; large buckets are
    compared in blocks of at most ``2 * BLOCK`` documents.  Only a spanning forest of
    each bucket is confirmed first.  Once components are known, all plausible pairs
    that lie across them are confirmed too, so no link between components is
    passed over.

    A text without words (null, empty) has no shingles and no links.  Rows that repeat
    an id are versions of one document: what is linked to one is linked to all.  Rows
    without an id take no part and stay, each with a null component.  Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(
        texts.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_a long, set_b long, first_halves array<long>"
        )
    )
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.select(F.col("first_id").alias("doc_id"), "set_a", "set_b")
    members = linkable.join(firsts, ["doc_id", "set_a", "set_b"], "left_semi").select(
        "doc_id", F.explode("first_halves").alias("key")
    )
    meetings = checkpointed(_blocked(members))
    met = meetings.select("doc_id").distinct()
    shingles = checkpointed(texts.join(met, "doc_id", "left_semi").mapInArrow(_set_rows, "doc_id long, shingles binary, sketch binary"))
    seen = shingles.select("doc_id", "sketch")
    sets = shingles.select("doc_id", "shingles")

    def confirmed(places: DataFrame) -> DataFrame:
        rows = places.join(seen, "doc_id").select("group", "key", "block", "doc_id", "component", "sketch")
        pairs = rows.repartition("group").sortWithinPartitions("group").mapInArrow(_group_pairs, "u long, v long").filter("u <> v").distinct()
        with_sets = pairs.join(sets.toDF("u", "set_u"), "u").join(sets.toDF("v", "set_v"), "v")
        return checkpointed(with_sets.select("u", "v", "set_u", "set_v").mapInArrow(_confirmed, "u long, v long"))

    near = connected_components(confirmed(meetings.withColumn("component", F.lit(None).cast("long"))))
    # Only groups that components divide can still hold a link; most need no second look.
    placed = meetings.join(near, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    divided = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    links = near.toDF("u", "v").unionByName(confirmed(placed.join(divided.select("group"), "group", "left_semi")))
    # Versions of one document may lie in several classes.
    versions = linkable.join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("u"), F.col("first_id").alias("v"))
    repeated = linkable.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("u"))
    found = connected_components(links.unionByName(versions.join(repeated, "u", "left_semi")))

    grouped = signed.join(classes, ["set_a", "set_b"], "left").join(found, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "first_id", "doc_id"))
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    dropped = near_duplicate_groups(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
