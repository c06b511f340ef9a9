"""Find benchmark passages in documents with suffix arrays over the documents.

Each task cuts its documents into shards of about ``SHARD_WORDS`` words and
builds a suffix array per shard: the positions of its words, sorted by the
words that follow. Every suffix of every benchmark item is then binary-searched
in the array, which gives all places where it continues verbatim for at least a
window. Overlapping places on one line of alignment are one match, so a match
is as long as the copied passage.

The benchmark is a given query set. It is sent to the tasks in blocks of at
most ``BLOCK_WORDS`` words. Each block is searched in a stage of its own, so a
task never holds more than one; documents are written between blocks, and a
benchmark of a single block needs no such copy. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import written

SHARD_WORDS = 1_000_000
BLOCK_WORDS = 2_000_000
#: A-Z become a-z; other ASCII characters than letters and digits part words.
_WORD_BYTES = bytes(
    ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)
) + bytes(range(128, 256))
_MATCH = "struct<start:int, n_words:int, item_id:string, item_start:int>"
_MATCH_TYPE = pa.list_(pa.struct(
    [("start", pa.int32()), ("n_words", pa.int32()), ("item_id", pa.string()), ("item_start", pa.int32())]
))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split(b" ")


class Passages:
    """Suffixes of benchmark items as rows of word numbers; numbers start at 1, and 0 is any other word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for _, words in items for w in words}))}
        #: By number of words that a suffix must match: the suffixes, their items and their places in the items.
        self.suffixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        found: dict[int, list] = {}
        for i, (_, words) in enumerate(items):
            size = min(window, len(words))
            ids = [self.numbers[w] for w in words]
            for start in range(len(ids) - size + 1):
                found.setdefault(size, []).append((ids[start : start + size], i, start))
        for size, rows in found.items():
            ids, item, start = zip(*rows)
            self.suffixes[size] = (_keys(np.array(ids, ">u4")), np.array(item), np.array(start))


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort and compare as the rows do."""
    rows = np.ascontiguousarray(rows, ">u4")
    return rows.view(f"S{4 * rows.shape[1]}")[:, 0]


def shard_matches(numbers: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(position, item, place in the item, words) of every place where a benchmark suffix continues for its window.

    ``numbers`` holds the word numbers of a shard, with 0 between documents.
    """
    # Words in a row, from each position on, that the benchmark knows.
    unknown = np.append(np.flatnonzero(numbers == 0), len(numbers))
    run = unknown[np.searchsorted(unknown, np.arange(len(numbers)))] - np.arange(len(numbers))
    for size, (suffixes, item, place) in passages.suffixes.items():
        # Suffixes that leave the benchmark's words too early cannot match and stay out of the array.
        positions = np.flatnonzero(run >= size)
        keys = _keys(np.lib.stride_tricks.sliding_window_view(numbers, size)[positions]) if len(positions) else None
        if keys is None:
            continue
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
        low, high = np.searchsorted(keys, suffixes, "left"), np.searchsorted(keys, suffixes, "right")
        hits = np.flatnonzero(high > low)
        for first in range(0, len(hits), 4096):
            some = hits[first : first + 4096]
            counts = high[some] - low[some]
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield positions[np.repeat(low[some], counts) + offsets], np.repeat(item[some], counts), np.repeat(place[some], counts), size


def _longest(position: np.ndarray, item: np.ndarray, place: np.ndarray, size: np.ndarray) -> Iterator[tuple]:
    """Join windows of one item that follow each other at the same shift: (position, words, item, place)."""
    order = np.lexsort((position, position - place, item))
    position, item, place, size = (x[order] for x in (position, item, place, size))
    new = np.ones(len(position), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(position - place) != 0) | (np.diff(position) != 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(position)) - 1
    return zip(position[starts], position[ends] - position[starts] + size[ends], item[starts], place[starts])


def _search(passages):
    def shard(texts: list[list[bytes]]) -> list[list[dict]]:
        known, known_passages = passages.value.numbers, passages.value
        numbers = np.fromiter(
            (n for words in texts for n in (*(known.get(w, 0) for w in words), 0)), ">u4", sum(map(len, texts)) + len(texts)
        )
        bounds = np.cumsum([len(words) + 1 for words in texts])
        found: list[list[dict]] = [[] for _ in texts]
        parts = [(p, i, at, np.full(len(p), size)) for p, i, at, size in shard_matches(numbers, known_passages)]
        if parts:
            for position, n, item, place in _longest(*map(np.concatenate, zip(*parts))):
                doc = int(np.searchsorted(bounds, position, "right"))
                start = int(position - (bounds[doc - 1] if doc else 0))
                found[doc].append(
                    {"start": start, "n_words": int(n), "item_id": known_passages.names[item], "item_start": int(place)}
                )
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches, texts, size = [], [], [], 0
            for text in batch.column("row").field("text").cast(pa.binary()):
                words = list(filter(None, words_of(text.as_py() or b"")))
                counts.append(len(words))
                texts.append(words)
                size += len(words)
                if size >= SHARD_WORDS:
                    matches += shard(texts)
                    texts, size = [], 0
            matches += shard(texts) if texts else []
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("matches"),
                    pa.array(counts, pa.int64()), pa.array(matches, _MATCH_TYPE),
                ],
                ["row", "matches", "n_words", "found"],
            )

    return run


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Passages]:
    items, size, searched = [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = [w for w in words_of(bytes(row.text or b"")) if w]
        if words:
            items.append((row.item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Passages(items, window)
            items, size = [], 0
            searched = True
    if items or not searched:
        yield Passages(items, window)


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(row, n_words, matches) of each row of ``docs``; row holds all its columns, text among them.

    matches lists the verbatim copies of benchmark passages: first word and
    number of words in the text, the item and the first word there. A copy has
    at least ``window`` words, or all words of a shorter item. Texts and items
    that are null or without words match nothing; an item without item_id
    matches under a null name.
    """
    rows = docs.select(F.struct("*").alias("row"), F.array().cast(f"array<{_MATCH}>").alias("matches"))
    kind = rows.schema["row"].dataType.simpleString()
    for i, block in enumerate(_blocks(benchmark, window)):
        if i:
            rows = written(rows, "decontamination")
        passages = docs.sparkSession.sparkContext.broadcast(block)
        searched = rows.select("row", "matches").mapInArrow(
            _search(passages), f"row {kind}, matches array<{_MATCH}>, n_words long, found array<{_MATCH}>"
        )
        rows = searched.select("row", "n_words", F.concat("matches", "found").alias("matches"))
    return rows


def n_words_hit() -> Column:
    """Words inside any match, each counted once."""
    return F.expr("""
        aggregate(
          sort_array(matches), named_struct('reach', 0, 'hit', 0L),
          (a, m) -> named_struct(
            'reach', greatest(a.reach, m.start + m.n_words),
            'hit', a.hit + greatest(0, m.start + m.n_words - greatest(a.reach, m.start))),
          a -> a.hit)""")


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    return with_matches(docs, benchmark, window).where(F.size("matches") == 0).select("row.*")
