"""Byte-pair encoding against an independent encoder, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from spendlens.llm import byte_pairs
from spendlens.llm.packing import default_vocabulary


@pytest.fixture(scope="module")
def codec():
    with open(default_vocabulary(), "rb") as file:
        return byte_pairs.BytePairCodec(file.read())


@pytest.fixture(scope="module")
def other(codec):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=codec.ranks, special_tokens={})


def test_random_texts_encode_alike(codec, other):
    draw = random.Random(3)
    alphabet = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "é", "日本", "🙂", "7", "#", "<|endoftext|>", " ", "\x1f"]
    texts = ["".join(draw.choices(alphabet, k=size)) for size in (0, 1, 2, 3, 5, 8, 40, 400) for _ in range(40)]
    found = codec.encode_all(texts)
    assert [list(ids) for ids in found] == [other.encode_ordinary(text) for text in texts]
    ends = np.cumsum([len(ids) for ids in found]).tolist()
    assert codec.decode_all(np.concatenate(found), ends) == [text.encode() for text in texts]


def test_many_pieces_are_taken_in_turns(codec, other, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_PIECES", 7)
    monkeypatch.setattr(byte_pairs, "_MAX_KNOWN", 20)
    monkeypatch.setattr(byte_pairs, "_CHARS", 10)
    texts = [[" ", "  ", "\n ", "\n\n", " \t"][k % 5].join(f"wörd{i * k}x" for i in range(k)) for k in range(30)]
    assert [list(ids) for ids in codec.encode_all(texts)] == [other.encode_ordinary(text) for text in texts]


def test_pieces_side_by_side_merge_like_single_ones(codec):
    draw = random.Random(5)
    for width in (2, 4, 8, 16, 32):
        pieces = [bytes(draw.choices(b"abcdetnosi \xc3\xa9", k=draw.randint(width // 2 + 1, width))) for _ in range(300)]
        alone = [byte_pairs.merge_pairs(piece, codec.ranks) for piece in pieces]
        # A piece that is a token itself is one id; merging may not reach it.
        both = byte_pairs.merge_side_by_side(pieces, width, codec.rank_of)
        assert all(a == b for a, b, piece in zip(alone, both, pieces) if piece not in codec.ranks)


def test_one_very_long_word(codec, other):
    for text in ("x" * 20_000, "abcab" * 3_000, " " * 5_000):
        assert list(codec.encode_all([text])[0]) == other.encode_ordinary(text)


def test_lowest_rank_goes_first_and_leftmost_among_equals():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert byte_pairs.merge_pairs(b"aaab", ranks) == (2, 3)
    assert byte_pairs.merge_pairs(b"aaa", ranks) == (2, 0)


def test_table_of_texts(odd_documents, no_documents, other):
    found = byte_pairs.token_digests(odd_documents)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for row in odd_documents.collect():
        text = row.text or ""
        ids = other.encode_ordinary(text)
        want.append((row.doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode())))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert byte_pairs.token_digests(no_documents).count() == 0
