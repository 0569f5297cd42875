"""Byte-level BPE: texts to token ids and back.

A text is split into words, and only distinct words are encoded. Their merges are
folded for all words of a length at once: each round joins, in every word, the
leftmost pair of pieces with the lowest rank, until no pair has one. Decoding
concatenates the bytes of the pieces. Ids travel as packed little-endian unsigned 32-bit
integers, which Spark can hash, measure and store without unpacking.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.iinfo(np.int32).max
LONG_WORD = 128
CHUNK_CHARS = 1 << 20
KEPT_WORDS = 1 << 19


class Ranks(NamedTuple):
    """A vocabulary: id of each single byte, bytes of each id, and the id that each pair of ids merges into."""

    single: np.ndarray
    pieces: list[bytes]
    pairs: np.ndarray
    merged: np.ndarray


def load_ranks(path: str | None = None) -> Ranks:
    """Read a rank file: per line a piece in base64 and its rank, which is also its id.

    The default is the 50k vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ids = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
    pieces = [b""] * (max(ids.values()) + 1)
    for piece, rank in ids.items():
        pieces[rank] = piece
    merges = {(ids[p[:i]] << 32) | ids[p[i:]]: rank for p, rank in ids.items() for i in range(1, len(p))
              if p[:i] in ids and p[i:] in ids}
    pairs = np.array(sorted(merges), dtype=np.int64)
    return Ranks(np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32), pieces, pairs,
                 np.array([merges[k] for k in pairs.tolist()], dtype=np.int32))


def _merge_ids(left: np.ndarray, right: np.ndarray, ranks: Ranks) -> np.ndarray:
    """What each pair of ids merges into, or NO_MERGE."""
    keys = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(ranks.pairs, keys), len(ranks.pairs) - 1)
    return np.where(ranks.pairs[at] == keys, ranks.merged[at], NO_MERGE)


def _fold(ids: np.ndarray, ranks: Ranks) -> list[np.ndarray]:
    """Merge a matrix of equally long words, one row each, and return each word's ids."""
    out: list = [None] * len(ids)
    rows = np.arange(len(ids))
    joined = _merge_ids(ids[:, :-1], ids[:, 1:], ranks)
    while len(rows):
        width = ids.shape[1]
        best = joined.argmin(axis=1) if width > 1 else np.zeros(len(rows), dtype=np.int64)
        lowest = joined[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NO_MERGE)
        done = lowest == NO_MERGE
        for row, word in zip(rows[done].tolist(), ids[done]):
            out[row] = word
        rows, ids, joined, best, lowest = (x[~done] for x in (rows, ids, joined, best, lowest))
        if not len(rows):
            break
        n, columns = np.arange(len(rows)), np.arange(width - 1)
        ids = np.where(columns <= best[:, None], ids[:, :-1], ids[:, 1:])
        ids[n, best] = lowest
        joined = np.where(columns[:-1] < best[:, None], joined[:, :-1], joined[:, 1:])
        for first in (best - 1, best):
            near = (first >= 0) & (first < width - 2)
            joined[n[near], first[near]] = _merge_ids(ids[n[near], first[near]], ids[n[near], first[near] + 1], ranks)
    return out


def _fold_long(word: bytes, ranks: Ranks) -> np.ndarray:
    """Merge one long word with a heap of pairs, so that time grows little more than its length."""
    ids = ranks.single[np.frombuffer(word, np.uint8)].tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    first = _merge_ids(np.array(ids[:-1]), np.array(ids[1:]), ranks)
    heap = [(int(first[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(first != NO_MERGE)]
    heapify(heap)
    known: dict = {}
    while heap:
        rank, i, left, right = heappop(heap)
        j = after[i]
        if ids[i] != left or j >= len(ids) or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = rank, -1, after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(ids):
                pair = (ids[a], ids[b])
                if pair not in known:
                    known[pair] = int(_merge_ids(np.array([pair[0]]), np.array([pair[1]]), ranks)[0])
                if known[pair] != NO_MERGE:
                    heappush(heap, (known[pair], a, *pair))
    return np.array([i for i in ids if i >= 0], dtype=np.int32)


def encode_words(words: list[bytes], ranks: Ranks) -> list[bytes]:
    """Packed ids of each word."""
    out: list = [b""] * len(words)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        which = np.flatnonzero(lengths == length).tolist()
        if length > LONG_WORD:
            folded = [_fold_long(words[i], ranks) for i in which]
        else:
            raw = np.frombuffer(b"".join([words[i] for i in which]), np.uint8).reshape(len(which), length)
            folded = _fold(ranks.single[raw], ranks)
        for i, ids in zip(which, folded):
            out[i] = ids.astype("<u4").tobytes()
    return out


def encode(text: Column, ranks: Ranks, docs: DataFrame, pattern: str = PATTERN) -> Column:
    """The token ids of each text as packed 32-bit integers; null and empty texts give no ids.

    No special tokens are recognised: their spellings are encoded like any other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks))
    known: dict[str, bytes] = {}

    @F.arrow_udf("binary")
    def encoded(column: pa.Array) -> pa.Array:
        vocabulary, split, out = Ranks(*shared.value), regex.compile(pattern).findall, []
        texts, row = column.fill_null(""), 0
        while row < len(texts):
            chunk, chars = [], 0
            while row < len(texts) and chars < CHUNK_CHARS:
                chunk.append(split(texts[row].as_py()))
                chars += sum(map(len, chunk[-1]))
                row += 1
            if len(known) > KEPT_WORDS:
                known.clear()
            new = list(set().union(*chunk).difference(known))
            known.update(zip(new, encode_words([w.encode() for w in new], vocabulary)))
            out += [b"".join(map(known.__getitem__, words)) for words in chunk]
        return pa.array(out, pa.binary())

    return encoded(text)


def decode(ids: Column, ranks: Ranks, docs: DataFrame) -> Column:
    """The bytes that packed token ids stand for; null gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks))

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        piece = Ranks(*shared.value).pieces.__getitem__
        return pa.array([None if x is None else b"".join(map(piece, np.frombuffer(x, "<u4").tolist()))
                         for x in (value.as_py() for value in column)], pa.binary())

    return decoded(ids)
