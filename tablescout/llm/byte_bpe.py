"""Byte-level BPE: texts to token ids and back, with a public vocabulary of ranks."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files: contractions, words, numbers, other
#: characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct matches of the split pattern whose ids a task remembers, and the longest that it
#: keeps.  At the bound it starts afresh.
REMEMBERED, LONGEST_KEPT = 400_000, 64
#: Texts whose ids or bytes a task holds at a time.
PART = 200


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file by id: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [token for _, token in ranked]


class PerfectHash:
    """A minimal perfect hash: n keys to n slots, with one small number per bucket of keys.

    Keys are hashed into buckets; the fullest choose first a displacement that puts all
    their keys into free slots.  Single keys, which come last, just name a free slot.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.moves = np.zeros(n // 3 + 1, np.int64)
        hashes = self._hashes(keys)
        bucket = (hashes % np.uint64(len(self.moves))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        free = np.ones(n, bool)
        tries = np.arange(1, 257, dtype=np.uint64)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            base = np.uint64(0)
            while True:
                slots = self._slot(hashes[group][None, :], (base + tries)[:, None])
                fits = free[slots].all(axis=1)
                if len(group) > 1:
                    ordered = np.sort(slots, axis=1)
                    fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    break
                base += np.uint64(256)
            first = int(fits.argmax())
            self.moves[bucket[group[0]]] = int(base + tries[first])
            free[slots[first]] = False
        single = [g[0] for g in groups if len(g) == 1]
        self.moves[bucket[single]] = -1 - np.flatnonzero(free)

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slot(self, hashes: np.ndarray, move: np.ndarray) -> np.ndarray:
        x = (hashes ^ (move * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of each key.  A key that wasn't given at the start gets some slot too."""
        hashes = self._hashes(keys)
        move = self.moves[(hashes % np.uint64(len(self.moves))).astype(np.int64)]
        return np.where(move < 0, -1 - move, self._slot(hashes, np.maximum(move, 0).astype(np.uint64)))


class Codec:
    """Encodes and decodes with one vocabulary; built on the driver, used in tasks."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.id_at = np.empty(len(tokens), np.int64)
        self.id_at[self.whole.slots(tokens)] = np.arange(len(tokens))

    def encode_batch(self, texts: list[str], known: dict[str, bytes], ranks: dict[bytes, int]) -> list[bytes]:
        """Packed ids of each text.  ``known`` remembers matches of the split pattern over batches."""
        pieces = [SPLITTER.findall(t) for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(known))
        coded = [p.encode("utf-8", "replace") for p in new]
        tokens = self.id_at[self.whole.slots(coded)].tolist() if coded else ()
        for piece, data, token in zip(new, coded, tokens):
            known[piece] = _pack([token] if self.tokens[token] == data else merge(data, ranks))
        packed = [b"".join(map(known.__getitem__, ps)) for ps in pieces]
        for piece in new:
            if len(piece) > LONGEST_KEPT:
                del known[piece]
        return packed

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


SPLITTER = regex.compile(SPLIT)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: join the neighbours of lowest rank, the leftmost first, while any fit.

    Parts form a linked list by their first byte, and a heap holds the possible joins with
    where they end.  An entry is stale if the two parts at its place no longer end there.
    """
    n, rank = len(piece), ranks.get
    ids = [ranks[piece[i:i + 1]] for i in range(n)]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        joined, i, end = heappop(heap)
        middle = after[i]
        if not middle or middle >= n or after[middle] != end:
            continue
        ids[i], ids[middle] = joined, -1
        after[i], after[middle], before[end] = end, 0, i
        if end < n and (r := rank(piece[i:after[end]])) is not None:
            heappush(heap, (r, i, after[end]))
        if i and (r := rank(piece[before[i]:end])) is not None:
            heappush(heap, (r, before[i], end))
    return [t for t in ids if t >= 0]


def encode(text: Column, codec: Codec) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded by itself, without special tokens.  A null
    text is encoded as an empty one, to no bytes.
    """
    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks, known = {t: i for i, t in enumerate(codec.tokens)}, {}
        for texts in batches:
            for start in range(0, len(texts), PART):
                part = [t or "" for t in texts.iloc[start:start + PART]]
                yield pd.Series(codec.encode_batch(part, known, ranks), dtype=object)

    return encoded(text)


def decode(ids: Column, codec: Codec) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            for start in range(0, len(packed), PART):
                yield pd.Series([codec.decode(p or b"") for p in packed.iloc[start:start + PART]], dtype=object)

    return decoded(ids)
