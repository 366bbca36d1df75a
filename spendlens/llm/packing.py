"""Packing tokenised documents into fixed-length training sequences.

How many sequences are needed depends only on how many pieces there are of each
length, and there are at most ``capacity`` lengths.  So the packing is worked out
on that small histogram, and each piece then looks up its own place by its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.tokens import TokenEncoder
from spendlens.session import checkpointed, ship_package

CAPACITY = 1024
END_OF_TEXT = 2
_SHARES = 64


@dataclass
class Run:
    """Pieces of one length, numbered on from ``rank``, that lie at ``offset`` of
    consecutive sequences."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class _Packer:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[Run] = []
        self.used: dict[int, int] = {}
        self.sequences = 0
        #: By free tokens: stretches of consecutive sequences (first, count).
        self.gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        rank = self.used.get(length, 0)
        self.runs.append(Run(length, rank, count, sequence, offset))
        self.used[length] = rank + count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fill(self, length: int, per_sequence: int, gap: int, first: int, count: int) -> None:
        for k in range(per_sequence):
            self.place(length, count, first, self.capacity - gap + k * length)
        self.gaps[gap - per_sequence * length].append((first, count))


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places ``counts[length]`` pieces of each length into few sequences.

    At most two pieces above a third of the capacity fit in a sequence.  They are
    matched greedily: the longest with the longest that still fits beside it.
    Smaller pieces then go, longest first, where they leave the least room.
    """
    packer = _Packer(capacity)
    left = {length: n for length, n in counts.items() if n > 0}
    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            other = next((x for x in large if x <= min(length, capacity - length) and left[x] - (x == length) > 0), 0)
            if not other:
                n, pair = left[length], 0
            elif other == length:
                n, pair = left[length] // 2, length
            else:
                n, pair = min(left[length], left[other]), other
            first = packer.open(n)
            packer.place(length, n, first, 0)
            left[length] -= n
            if pair:
                packer.place(pair, n, first, length)
                left[pair] -= n
            packer.gaps[capacity - length - pair].append((first, n))
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        todo, gap = left[length], length
        while todo:
            while gap < capacity and not packer.gaps[gap]:
                gap += 1
            fits = gap // length
            if gap == capacity:
                packer.gaps[gap].append((packer.open(-(-todo // fits)), -(-todo // fits)))
            first, n = packer.gaps[gap].pop()
            whole = min(n, todo // fits)
            if whole:
                packer.fill(length, fits, gap, first, whole)
            todo -= whole * fits
            first, n = first + whole, n - whole
            if n and todo:
                packer.fill(length, todo, gap, first, 1)
                first, n, todo = first + 1, n - 1, 0
            if n:
                packer.gaps[gap].append((first, n))
    return packer.runs


def _piece_batches(ranks: bytes, capacity: int, with_ids: bool):
    schema = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids, bounds = encoder(batch.column(1))
                rows = []
                for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                        part = own[x:y]
                        rows.append((doc, k, x, y - x, zlib.crc32(part.tobytes()), *([part.astype(np.int32)] * with_ids)))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema)

    return pieces


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token ids of each document, an end mark included, in pieces of at most ``capacity``.

    Only documents above the capacity are cut; their first piece takes the
    remainder.  ``vocabulary`` is a ``.tiktoken`` file on the driver.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_piece_batches(ranks, capacity, with_ids), schema)


def default_vocabulary() -> str:
    """The 50k byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start`` (tokens of the document
    before it), ``length, ids_crc32, sequence_id, offset`` (its place in the
    sequence, without gaps from 0), and with ``with_ids`` the token ``ids``.

    A null or empty text is one piece that holds the end mark alone.  Rows that
    repeat an id are packed each on its own; a null id stays null.  An empty table
    gives an empty result, and other columns are ignored.
    """
    pieces = checkpointed(tokenised_pieces(docs, vocabulary or default_vocabulary(), capacity, with_ids))
    # Pieces of one length are numbered in shares, so that no length meets in one task.
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SHARES)).cast("int"))
    counted = shared.groupBy("length", "share").count().orderBy("length", "share").collect()  # capacity x shares at most
    counts: dict[int, int] = {}
    first_rank = np.zeros((capacity + 1, _SHARES), dtype=np.int64)
    for row in counted:
        first_rank[row["length"], row["share"]] = counts.get(row["length"], 0)
        counts[row["length"]] = counts.get(row["length"], 0) + row["count"]
    runs = sorted(pack_lengths(counts, capacity), key=lambda r: (r.length, r.rank))
    # One number line for all lengths: a piece's rank after all ranks of shorter lengths.
    base = np.concatenate([[0], np.cumsum([counts.get(length, 0) for length in range(capacity + 1)])])
    begins = np.array([base[r.length] + r.rank for r in runs], dtype=np.int64)
    sequences = np.array([r.sequence for r in runs], dtype=np.int64)
    offsets = np.array([r.offset for r in runs], dtype=np.int64)

    columns = pieces.columns

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, share, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "share", "number"))
            place = base[length] + first_rank[length, share] + number - 1
            run = np.searchsorted(begins, place, side="right") - 1
            kept = [batch.column(c) for c in columns]
            found = [pa.array(sequences[run] + place - begins[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([*kept, *found], [*columns, "sequence_id", "offset"])

    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    numbered = shared.withColumn("number", F.row_number().over(order))
    return numbered.mapInArrow(locate, f"{pieces._jdf.schema().toDDL()}, sequence_id long, offset long")
