"""Hashing the words and word shingles of whole Arrow batches with NumPy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Nothing here loops over words in Python, so hashing keeps up with reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
SHINGLE_WORDS = 5

_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words in which no digit, ASCII punctuation or control character counts.
_IS_LETTER = np.ones(256, dtype=bool)
_IS_LETTER[:128] = [chr(c).isalpha() for c in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` repeatable odd 64-bit multipliers."""
    start = (seed * 0x9E3779B97F4A7C15) % 2**64
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(start)) | _U(1)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_runs(raw: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of bytes that begins at ``firsts`` and ends before the next."""
    lengths = np.diff(np.append(firsts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(firsts, lengths)
    weights = seeds(int(lengths.max()), 7)
    sums = np.add.reduceat((raw.astype(_U) + _U(1)) * weights[place], firsts)
    return mix(sums + lengths.astype(_U))


def _hash_chunk(raw: np.ndarray, cuts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start bytes of the words of one chunk; ``cuts`` are text starts inside it."""
    inside = is_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] |= inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, _U), starts
    return hash_runs(_LOWER[raw[inside]], (np.cumsum(inside) - 1)[starts]), starts


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end
    (``len(texts) + 1`` numbers).  With ``letters_only`` a word is a run of letters,
    so that punctuation does not tell words apart.  Works in chunks cut at white space, so one very
    long text needs no more memory at a time than many short ones."""
    raw, offsets = flat_bytes(texts)
    is_word = _IS_LETTER if letters_only else _IS_WORD
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = min(at + CHUNK_BYTES, len(raw))
        while end < len(raw) and is_word[raw[end]] and is_word[raw[end - 1]]:
            step = np.flatnonzero(~is_word[raw[end : end + CHUNK_BYTES]])
            end = end + int(step[0]) if len(step) else min(end + CHUNK_BYTES, len(raw))
        cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        found, places = _hash_chunk(raw[at:end], cuts, is_word)
        hashes.append(found)
        starts.append(places + at)
        at = end
    if not hashes:
        return np.empty(0, _U), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _sequence(words: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words beginning at each of ``firsts``."""
    out = np.full(len(firsts), n, dtype=_U)
    for k in range(n):
        out = mix(out * _U(0x9E3779B97F4A7C15) + words[firsts + k])
    return out


def word_starts(texts: pa.Array, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size the hashes of the first bytes of all words made of letters, in order."""
    raw, offsets = flat_bytes(texts)
    inside = _IS_LETTER[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[offsets < len(raw)]
    begins[cuts] |= inside[cuts]
    starts = np.flatnonzero(begins)
    padded = np.append(np.where(inside, _LOWER[raw], np.uint8(0)), np.zeros(max(sizes), np.uint8))
    out, code, alive = [], np.zeros(len(starts), _U), np.ones(len(starts), dtype=bool)
    for k in range(max(sizes)):
        letter = padded[starts + k]
        alive &= letter > 0
        code = code * _U(257) + np.where(alive, letter, 0).astype(_U)
        if k + 1 in sizes:
            out.append(code.copy())
    return out


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = _sequence(words, np.arange(max(0, len(words) - n + 1)), n)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        elif b > a:
            yield _sequence(words, np.array([a]), int(b - a))
        else:
            yield np.empty(0, _U)
