"""Ranked word search for many queries at once, sharing the work that queries have in common.

A document's score for a query adds up a contribution of each query word. Queries
overlap: many hold the same common words. ``SharedSums`` orders the words by how many queries
hold them and joins neighbours pairwise, level by level. Two queries that hold the
same words in a range of that order share one partial sum there, so the sums form
a graph in which every shared set of words is added up once per document, and
each query is one of its ends.

Documents are read twice: once for the statistics of the query words, once to
score them. Each task keeps only its best documents per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.session import run_dir

#: Words are runs of letters, digits and characters outside ASCII; only A-Z change case.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Numbers that one batch of documents may hold in memory (8 bytes each).
_CELLS = 1 << 22


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLDED).split()


class SharedSums:
    """Partial sums of the words of ``queries`` (each a count per word), every shared one once.

    ``leaves`` are (word number, count), ``steps`` add two earlier sums, and
    ``ends`` name the sum of each query.
    """

    def __init__(self, queries: list[Counter]):
        held = Counter(word for query in queries for word in query)
        self.words = {word: i for i, word in enumerate(sorted(held, key=lambda w: (-held[w], w)))}
        leaves = {(self.words[w], n): 0 for query in queries for w, n in query.items()}
        for number, leaf in enumerate(leaves):
            leaves[leaf] = number
        steps: dict[tuple[int, int], int] = {}
        self.ends = []
        for query in queries:
            level = {place: leaves[place, n] for place, n in sorted((self.words[w], n) for w, n in query.items())}
            while len(level) > 1:
                joined = {}
                for place, node in level.items():
                    other = joined.get(place // 2)
                    joined[place // 2] = node if other is None else steps.setdefault((other, node), len(leaves) + len(steps))
                level = joined
            self.ends.append(next(iter(level.values())))
        self.leaves, self.steps = np.array(list(leaves)).reshape(-1, 2), list(steps)

    def totals(self, places: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
        """Sums per query (rows) and document (columns) of values given by word number and column."""
        per_word = np.zeros((len(self.words), width), np.int64)
        per_word[places, columns] = values
        sums = np.empty((len(self.leaves) + len(self.steps), width), np.int64)
        np.multiply(per_word[self.leaves[:, 0]], self.leaves[:, 1:], out=sums[: len(self.leaves)])
        for i, (a, b) in enumerate(self.steps, len(self.leaves)):
            np.add(sums[a], sums[b], out=sums[i])
        return sums[self.ends]


def _statistics(words: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                found = words_of(text.as_py())
                documents += bool(found)
                length += len(found)
                held.update(words.intersection(found))
        rows = [(None, documents), (b"", length), *held.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"]
        )

    return run


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:k]


def _search(shared, k: int):
    """Score documents in batches; yield each task's ``k`` best per query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights, documents, length, item_ids = shared.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(sums.ends)
        least = np.ones(len(sums.ends), np.int64)
        width = min(1024, max(1, _CELLS // (len(sums.leaves) + len(sums.steps) + len(sums.words))))

        def score(rows: list[tuple[int, Counter, int]]) -> None:
            places, columns, counts, sizes = [], [], [], []
            for column, (_, found, n) in enumerate(rows):
                known = [(sums.words[w], tf) for w, tf in found.items() if w in sums.words]
                places += [p for p, _ in known]
                counts += [tf for _, tf in known]
                columns += [column] * len(known)
                sizes += [75 + 25 * n * documents // length] * len(known)
            places, tf, size = (np.array(x, np.int64) for x in (places, counts, sizes))
            values = weights[places] * (1_000_000_000 * tf // (1000 * tf + 12 * size))
            totals = sums.totals(places, np.array(columns, np.int64), values, len(rows))
            ids = np.array([r[0] for r in rows], np.int64)
            open_ = totals >= least[:, None]
            for query in np.flatnonzero(open_.any(1)):
                new = open_[query]
                found, names = np.append(tops[query][0], totals[query][new]), np.append(tops[query][1], ids[new])
                kept = best(found, names, k)
                tops[query] = found[kept], names[kept]
                if len(kept) == k:
                    least[query] = found[kept[-1]]

        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                found = words_of(text.as_py())
                if found:
                    rows.append((doc_id, Counter(found), len(found)))
                if len(rows) == width:
                    score(rows)
                    rows = []
        if rows:
            score(rows)
        query = np.repeat(np.arange(len(tops), dtype=np.int32), [len(t[0]) for t in tops])
        found, names = (np.concatenate([t[i] for t in tops]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([item_ids[q] for q in query], pa.int64()), pa.array(query), pa.array(names), pa.array(found)],
            ["item_id", "query", "doc_id", "score"],
        )

    return run


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """(item_id, query, doc_id, score): the best documents of each task for the items, which all hold words."""
    spark = docs.sparkSession
    sums = SharedSums([Counter(words_of(item.text.encode())) for item in items])
    counted = docs.select("text").mapInArrow(_statistics(frozenset(sums.words)), "word binary, n long")
    n = {None if r.word is None else bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    documents, length = n.get(None, 0), n.get(b"", 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n.get(w, 0) + 1))) for w in sums.words], np.int64)
    shared = spark.sparkContext.broadcast((sums, weights, documents, length, [item.item_id for item in items]))
    named = docs.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(_search(shared, k), "item_id long, query int, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 20, words_per_block: int = 100_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    More columns are ignored. Fewer rows come back where fewer documents share a
    word with the item; an item without words has none. Equal scores rank by
    doc_id. Documents without doc_id count in the statistics but are not ranked;
    repeated documents take a rank each. Repeated items are one item; different
    texts under one item_id are ranked each on its own.

    Items are taken in blocks of about ``words_per_block`` words, each with its
    own passes over the documents, so their number is not limited by memory.
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "lexical-search")
    holds_word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    items = items.select("item_id", "text").where(F.col("text").rlike(holds_word)).distinct()
    length = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = length // (6 * words_per_block) + 1
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if mine:
            _search_block(docs, sorted(mine, key=lambda r: (r.text, str(r.item_id))), k).write.parquet(f"{out}/block={block}")
    if not length:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = spark.read.schema("item_id long, query int, doc_id long, score long, block int").parquet(out)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
