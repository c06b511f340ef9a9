"""Byte-level BPE: text to token ids and back, with a published vocabulary.

A text is cut into pre-tokens, and each distinct pre-token of a batch is
resolved once, in two tiers:

* a minimal perfect hash over the vocabulary answers for pre-tokens that are
  tokens themselves, with two array reads and one comparison;
* any other pre-token is merged from its bytes: a heap holds the possible
  merges by rank over a doubly linked list, so a long pre-token costs
  n log n and not n squared.

The vocabulary (one line a token: base64 bytes, then rank) is read once on the
driver and broadcast; its size does not depend on the corpus.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest as _hash

#: The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens that a task remembers between batches; beyond it the memory starts anew.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, ordered by id (0, 1, 2, ...)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: ids are not 0 to {len(tokens) - 1}")
    return tokens


class PerfectHash:
    """Minimal perfect hash of fixed keys: every key has a slot of its own, and there are no other slots.

    Keys fall into buckets by one half of their hash. Each bucket stores the
    first seed that sends all its keys to free slots, largest buckets first;
    buckets of one key take the slots that remain and store them directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        hashes = [_hash(k) for k in keys]
        buckets: dict[int, list[int]] = {}
        for i, h in enumerate(hashes):
            buckets.setdefault(h % n, []).append(i)
        self.seeds, self.ids = [0] * n, [-1] * n
        single = []
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                single.append((b, members[0]))
                continue
            seed = 0
            while True:
                slots = {self._slot(hashes[i], seed) for i in members}
                if len(slots) == len(members) and all(self.ids[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for i in members:
                self.ids[self._slot(hashes[i], seed)] = i
        for (b, i), slot in zip(single, [s for s, i in enumerate(self.ids) if i < 0]):
            self.seeds[b] = -slot - 1
            self.ids[slot] = i

    def _slot(self, h: int, seed: int) -> int:
        return ((h >> 32) ^ (seed * 0x9E3779B1)) * 0x85EBCA6B % 0xFFFFFFFB % self.size

    def candidate(self, key: bytes) -> int:
        """Position of the only key that can equal ``key``."""
        h = _hash(key)
        seed = self.seeds[h % self.size]
        return self.ids[-seed - 1 if seed < 0 else self._slot(h, seed)]


class Codec:
    """Encodes and decodes with one vocabulary; ids are handled as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.table = PerfectHash(tokens)
        self.bytes = [self.rank(bytes([b])) for b in range(256)]
        #: Token that two adjacent tokens make, by both ids; every way to cut a token in two is here.
        self.merges = {
            left << 32 | right: i
            for i, token in enumerate(tokens)
            for cut in range(1, len(token))
            if (left := self.rank(token[:cut])) is not None and (right := self.rank(token[cut:])) is not None
        }
        self.split = regex.compile(PATTERN).findall
        self.known = _Remembered(self.resolve)

    def rank(self, piece: bytes) -> int | None:
        i = self.table.candidate(piece)
        return i if self.tokens[i] == piece else None

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself: merge the pair of lowest rank, leftmost first, until none is left."""
        merge = self.merges.get
        ids = [self.bytes[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Token that each part makes with the next one, or -1.
        made = [merge(left << 32 | right, -1) for left, right in zip(ids, ids[1:])] + [-1]
        # (rank, start) of each possible merge, packed into one small integer that orders the same way.
        bits = n.bit_length()
        starts = (1 << bits) - 1
        heap = [rank << bits | start for start, rank in enumerate(made) if rank >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            start, rank = top & starts, top >> bits
            if made[start] != rank:
                continue  # one of the two parts has changed since
            gone = after[start]
            after[start] = stop = after[gone]
            ids[start], ids[gone], made[start], made[gone] = rank, -1, -1, -1
            if stop < n:
                before[stop] = start
                made[start] = longer = merge(rank << 32 | ids[stop], -1)
                if longer >= 0:
                    heappush(heap, longer << bits | start)
            if start:
                left = before[start]
                made[left] = longer = merge(ids[left] << 32 | rank, -1)
                if longer >= 0:
                    heappush(heap, longer << bits | left)
        return [i for i in ids if i >= 0]

    def resolve(self, piece: str) -> bytes:
        """Token ids of one pre-token."""
        raw = piece.encode()
        rank = self.rank(raw)
        return array("I", self.merged(raw) if rank is None else [rank]).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, without special tokens."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.split(text)))


class _Remembered(dict):
    """Answers of a function by argument, worked out when first asked for."""

    def __init__(self, answer):
        self.answer = answer

    def __missing__(self, key):
        self[key] = value = self.answer(key)
        return value


def token_bytes(tokens: list[bytes], ids: bytes) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) of each row of ``docs`` (doc_id long, text string; more columns ignored).

    ids is binary: little-endian unsigned 32-bit token ids. A null or empty
    text has none. ``ranks_path`` is read on the driver.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [codec.value.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decoded(rows: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, text) of rows that ``encoded`` made; text is binary, as ids may end inside a character."""
    tokens = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [token_bytes(tokens.value, i.as_py() or b"") for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "text"]
            )

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text binary")
