"""Byte-level BPE encoding and decoding of whole tables of texts.

A text is split into pieces, and the bytes of each piece are merged pair by pair,
lowest rank first and leftmost among equals.  The ranks of all pairs stand in a
segment tree over the piece's byte positions, so the next pair is read at its root
and a merge changes three leaves.  A piece of n bytes takes about n log n steps,
also where it is one very long word.  Short pieces, which are nearly all, are merged
side by side: each is a row of the same arrays.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.packing import default_vocabulary
from spendlens.session import ship_package

#: How the vocabulary splits a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where a text can be cut without cutting a piece: a space before anything but white space begins one.
_CUT = regex.compile(r" (?=\S)")
_CHARS = 1_000_000

_NO_PAIR = 2**62
_MAX_KNOWN = 400_000
#: Pieces looked up at a time, and the bytes of the longest ones merged side by side.
_PIECES = 200_000
_SHORT = 32
_ROWS = 500


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece.

    A part of the piece is known by the position of its first byte.  Its leaf holds
    ``rank * width + position`` for the pair that it forms with the next part, so the
    smallest key is the leftmost pair of the lowest rank.
    """
    if piece in ranks:
        return (ranks[piece],)
    size = len(piece)
    width = 1 << (size - 1).bit_length()
    rank_of = ranks.get
    tree = [_NO_PAIR] * (2 * width)
    for at in range(size - 1):
        rank = rank_of(piece[at : at + 2])
        if rank is not None:
            tree[width + at] = rank * width + at
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    while tree[1] != _NO_PAIR:
        at = tree[1] % width
        taken = ends[at]
        end = ends[at] = ends[taken]
        # The pairs that change: of the part merged away, of the merged part, and of the part before it.
        pairs = [(taken, None), (at, rank_of(piece[at : ends[end]]) if end < size else None)]
        if end < size:
            before[end] = at
        if at:
            pairs.append((before[at], rank_of(piece[before[at] : end])))
        for start, rank in pairs:
            least = _NO_PAIR if rank is None else rank * width + start
            node = width + start
            tree[node] = least
            while node > 1:
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = least
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return tuple(ids)


class PairRanks:
    """Ranks of all pairs of tokens that merge, to look up whole arrays of pairs.

    A token's id is its rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.pairs = np.array([*sorted(found), 2**63 - 1])
        self.ranks = np.array([found.get(pair, -1) for pair in self.pairs.tolist()])
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1; an id of -1 is no token."""
        pair = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def merge_side_by_side(pieces: list[bytes], width: int, rank_of: PairRanks) -> list[tuple[int, ...]]:
    """What :func:`merge_pairs` gives for each piece; none has more than ``width`` bytes, a power of two.

    Row r of a table with c columns lies at ``r * c`` of a flat array.
    """
    n, wide = len(pieces), width + 1
    sizes = np.fromiter(map(len, pieces), np.int64, n)
    raw = np.frombuffer(b"".join(piece.ljust(wide, b"\0") for piece in pieces), np.uint8).reshape(n, wide)
    alive = np.arange(wide) < sizes[:, None]
    tokens = np.where(alive, rank_of.bytes[raw], -1)
    tree = np.full((n, 2 * width), _NO_PAIR)
    first = rank_of(tokens[:, :-1], tokens[:, 1:])
    tree[:, width:] = np.where(first < 0, _NO_PAIR, first * width + np.arange(width))
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    ends = np.tile(np.arange(1, wide + 1), n)
    before = np.tile(np.arange(-1, width), n)
    tree, part, starts = tree.ravel(), tokens.ravel(), alive.ravel()
    rows = np.arange(n)
    while True:
        root = tree[rows * 2 * width + 1]
        rows, root = rows[root < _NO_PAIR], root[root < _NO_PAIR]
        if not len(rows):
            break
        base, at, rank = rows * wide, root % width, root // width
        taken = ends[base + at]
        end = ends[base + taken]
        ends[base + at], before[base + end], part[base + at], starts[base + taken] = end, at, rank, False
        left = before[base + at]
        with_right = rank_of(rank, part[base + end])
        with_left = np.where(left < 0, -1, rank_of(part[base + left], rank))
        # A first part has no pair before it; the leaf of the part merged away is cleared twice instead.
        for start, new in ((taken, np.full(len(rows), -1)), (at, with_right), (np.where(left < 0, taken, left), with_left)):
            node, row = width + start, rows * 2 * width
            least = np.where(new < 0, _NO_PAIR, new * width + start)
            tree[row + node] = least
            while node[0] > 1:
                least = np.minimum(least, tree[row + (node ^ 1)])
                node >>= 1
                tree[row + node] = least
    ids = part[starts].tolist()
    bounds = np.cumsum(starts.reshape(n, wide).sum(axis=1)).tolist()
    return [tuple(ids[a:b]) for a, b in zip([0, *bounds], bounds)]


def split_text(text: str) -> Iterator[list[str]]:
    """The pieces of a text, a stretch of it at a time."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _CHARS)
        end = cut.start() if cut else len(text)
        yield SPLIT.findall(text, start, end)
        start = end


class BytePairCodec:
    """Encodes and decodes texts; ``vocabulary`` is the content of a ``.tiktoken`` file.

    Words repeat, so the ids of recent pieces are kept.
    """

    def __init__(self, vocabulary: bytes):
        pairs = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = np.full(max(self.ranks.values()) + 1, None, dtype=object)
        self.tokens[list(self.ranks.values())] = list(self.ranks)
        self.rank_of = PairRanks(self.ranks)
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Makes sure that the ids of all ``pieces`` are known."""
        if len(self.known) > _MAX_KNOWN:
            self.known.clear()
        short: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            content = piece.encode()
            if content in self.ranks or len(content) > _SHORT:
                self.known[piece] = merge_pairs(content, self.ranks)
            else:
                short.setdefault(1 << (len(content) - 1).bit_length(), []).append(piece)
        for width, own in short.items():
            self.known.update(zip(own, merge_side_by_side([piece.encode() for piece in own], width, self.rank_of)))

    def encode_all(self, texts: Iterable[str]) -> list[array]:
        """Token ids of each text; strings of special tokens are ordinary text."""
        out, waiting, pieces = [], [], 0

        def finish() -> None:
            self._learn(set(chain.from_iterable(block for _, block in waiting)))
            for ids, block in waiting:
                ids.extend(chain.from_iterable(map(self.known.__getitem__, block)))
            waiting.clear()

        for text in texts:
            out.append(array("i"))
            for block in split_text(text):
                waiting.append((out[-1], block))
                pieces += len(block)
                if pieces >= _PIECES:
                    finish()
                    pieces = 0
        finish()
        return out

    def decode_all(self, ids: np.ndarray, ends: Sequence[int]) -> list[bytes]:
        """The bytes of consecutive texts, whose ids end at ``ends``."""
        parts = self.tokens[ids].tolist()
        return [b"".join(parts[a:b]) for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def _codec(vocabulary: bytes) -> BytePairCodec:
    """Kept from task to task."""
    return BytePairCodec(vocabulary)


def _read(vocabulary: str | None) -> bytes:
    with open(vocabulary or default_vocabulary(), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text of ``docs``.

    ``vocabulary`` is a ``.tiktoken`` file on the driver, by default the 50k one in
    the folder that ``TOKENIZER_DIR`` names.  Texts are encoded whole.  A null or
    empty text has no ids.  Every row gives a row, repeated ones and those without an
    id too.  An empty table gives an empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = _read(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                ids = codec.encode_all(text or "" for text in batch.column(1).to_pylist())
                ends = array("i", [0])
                for own in ids:
                    ends.append(ends[-1] + len(own))
                flat = pa.array(memoryview(b"".join(ids)).cast("i") if ends[-1] else [], pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, ids`` and ``decoded``, the bytes of the text that the ids stand for.

    Takes the rows of :func:`encode_texts`; null ids give no bytes, and an id outside
    the vocabulary fails.
    """
    ship_package(encoded.sparkSession)
    content = _read(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
                texts = codec.decode_all(batch.column(1).flatten().to_numpy(), np.cumsum(sizes).tolist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes every text, decodes the ids again and returns ``doc_id, n_tokens`` and
    digests of the ids and of the decoded bytes; see :func:`encode_texts`."""
    both = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
