"""Token ids of whole Arrow batches of texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from spendlens.llm.words import CHUNK_BYTES, flat_bytes, hash_runs

#: How a byte-level BPE vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MAX_KNOWN = 1_000_000

#: Bytes that may begin white space: after a space they do not surely begin a new part.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


class TokenEncoder:
    """Encodes batches of texts.

    The vocabulary never merges across a space that comes before a character
    other than white space, so texts are cut there.  Words repeat: each distinct
    part of a batch is encoded once, and the ids of recent parts are kept.  Parts
    are told apart by 64-bit hashes.  ``ranks`` is the content of a ``.tiktoken``
    vocabulary file.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={})
        self.token_bytes = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        self.token_bytes[list(merges.values())] = [len(token) for token in merges]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.firsts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def _encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that may follow each other in a text, and the number of ids of each."""
        ids = np.array(self.encoding.encode_ordinary(b"".join(parts).decode()), dtype="<u4")
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(part) for part in parts])) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        """Adds new parts, given in ascending order of their keys."""
        joined = [i for i, part in enumerate(parts) if part[0] == 32]
        alone = [i for i, part in enumerate(parts) if part[0] != 32]  # beginnings of texts
        sizes, firsts, ids, at = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), [self.ids], len(self.ids)
        for group in [joined, *[[i] for i in alone]]:
            if group:
                found, counts = self._encode([parts[i] for i in group])
                sizes[group], firsts[group] = counts, at + np.cumsum(counts) - counts
                ids.append(found)
                at += len(found)
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.firsts = np.insert(self.firsts, places, firsts)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate(ids)

    def _chunk(self, raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one stretch of bytes, and how many of them come before each cut."""
        begins = np.zeros(len(raw), dtype=bool)
        begins[:-1] = (raw[:-1] == 32) & ~_MAYBE_SPACE[raw[1:]]
        begins[cuts] = True
        begins[0] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(raw))
        keys, example, which = np.unique(hash_runs(raw, starts), return_index=True, return_inverse=True)
        if len(self.keys) > _MAX_KNOWN:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        text = raw.tobytes()
        self._learn(keys[new], [text[starts[i] : ends[i]] for i in example[new]])
        at = np.searchsorted(self.keys, keys)[which]
        counts = self.sizes[at]
        before = np.cumsum(counts) - counts
        take = np.arange(int(counts.sum())) + np.repeat(self.firsts[at] - before, counts)
        return self.ids[take], before[np.searchsorted(starts, cuts)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin and end (``len(texts) + 1``
        numbers).  A null text has none."""
        raw, offsets = flat_bytes(texts)
        ids, bounds, at, done = [], [], 0, 0
        while at < len(raw):
            end = min(at + CHUNK_BYTES, len(raw))
            while end < len(raw) and (raw[end] != 32 or _MAYBE_SPACE[raw[min(end + 1, len(raw) - 1)]]):
                end += 1
            cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
            found, before = self._chunk(raw[at:end], cuts)
            ids.append(found)
            bounds.append(before + done)
            done += len(found)
            at = end
        bounds.append(np.full(len(offsets) - sum(map(len, bounds)), done))
        return (np.concatenate(ids) if ids else np.empty(0, "<u4")), np.concatenate(bounds).astype(np.int64)
