"""Score documents by cross-entropy difference between two word-pair models.

A target model (documents known to be good) and a background model (all
others) count the same pairs of neighbouring words, every one that the corpus
has. The background is scaled to the size of the target, so neither is sharper
than the other. A document's score is its mean loss per pair under the target
less that under the background; the lower, the more it reads like the target.
Its own counts are taken out of the model that holds them first, or else it
would recall its own label.

Pairs are dealt into buckets by their hash, so all documents with the same pair
meet in one bucket. There they are counted and scored at once, and no table of
counts is stored. The number of buckets follows the size of the corpus. Pairs
that very many documents have are counted beforehand and dealt by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODELS = ["target", "background"]
#: Pairs in one bucket, and documents dealt at a time; both are worked on in memory.
BUCKET, DOCUMENTS = 3_000_000, 2_000
#: A pair is common if more than this share of documents have it. One in SAMPLED documents serves to find such pairs.
COMMON, SAMPLED = 0.005, 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pair_hashes(text: bytes | None) -> np.ndarray:
    """The pairs of neighbouring words of a text as 64-bit hashes; A-Z count as a-z."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (hashes[:-1] * _STEP + hashes[1:]).view(np.int64)


def _some_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of each document."""
    for batch in batches:
        found = [np.unique(pair_hashes(t.as_py())) for t in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["pair"])


def _count(common: np.ndarray):
    """Totals of both models (pair null), and the counts of the pairs in the sorted array ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((2, len(common)), np.int64), [0, 0]
        for batch in batches:
            for text, target in zip(batch.column("text").cast(pa.binary()), batch.column("target").to_pylist()):
                pairs = pair_hashes(text.as_py())
                totals[not target] += len(pairs)
                if len(common) and len(pairs):
                    places = np.minimum(np.searchsorted(common, pairs), len(common) - 1)
                    np.add.at(counts[int(not target)], places[common[places] == pairs], 1)
        columns = [pa.array([None, *common.tolist()], pa.int64()), *[pa.array([t, *c.tolist()], pa.int64()) for t, c in zip(totals, counts)]]
        yield pa.RecordBatch.from_arrays(columns, ["pair", *MODELS])

    return run


def common_pairs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that very many documents have, with their counts in both models as columns, and the number of all pairs in each model.

    A sample finds these pairs; it decides only where they are counted. Their
    number is at most the mean length of a document divided by ``COMMON``.
    """
    some = docs.where(F.pmod("doc", F.lit(SAMPLED)) == 0)
    seen = some.select("text").mapInArrow(_some_pairs, "pair long").groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    pairs = [r.pair for r in seen.where(F.col("n") > F.greatest(F.lit(COMMON * some.count()), F.lit(2))).collect()]
    counts = docs.select("text", "target").mapInArrow(_count(np.array(sorted(pairs), np.int64)), "pair long, target long, background long")
    rows = [tuple(r) for r in counts.groupBy("pair").agg(*[F.sum(m).alias(m) for m in MODELS]).collect()]
    totals = [r[1:] for r in rows if r[0] is None] or [(0, 0)]
    return np.array(sorted(r for r in rows if r[0] is not None), np.int64).reshape(-1, 3), np.array(totals[0])


def _is_in(common: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each pair is common, and its place among the common ones."""
    if not len(common):
        return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64)
    places = np.minimum(np.searchsorted(common[:, 0], pairs), len(common) - 1)
    return common[places, 0] == pairs, places


_DEALT = "bucket int, origin long, targets int, size int, pairs binary, docs binary"
_TOLD = "origin long, size int, sums binary, docs binary"


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed bytes; most of what is sent are small or repeated numbers."""
    return pa.compress(b"".join(c.tobytes() for c in columns), "zstd", asbytes=True)


def _unpacked(content: bytes, size: int, *types: type) -> list[np.ndarray]:
    starts = np.cumsum([0, *[size * np.dtype(t).itemsize for t in types]]).tolist()
    content = pa.decompress(content, starts[-1], "zstd")
    return [np.frombuffer(content, t, size, start) for t, start in zip(types, starts)]


def _bits(own: np.ndarray, whole: np.ndarray, weight: float) -> np.ndarray:
    """The logarithm of how often others have a pair."""
    return np.log2((whole - own) * weight + 1)


def _deal(shared, scale: float, buckets: int):
    """Pairs of a batch of documents by bucket; a document is known there by its place in the batch, those of the target first.

    origin is the same for all rows of a batch, so that what buckets say about its documents can come back together.
    One more row has the documents' keys, with the sums for common pairs, which need no bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, b.num_rows, DOCUMENTS)):
            target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            batch, targets = batch.take(pa.array(np.argsort(~target, kind="stable"))), int(target.sum())
            docs, copies = batch.column("doc").to_numpy(), batch.column("copies").to_numpy()
            found = [pair_hashes(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            pairs, owners = np.concatenate([np.zeros(0, np.int64), *found]), np.repeat(np.arange(len(found)), [len(f) for f in found])

            is_common, places = _is_in(shared.value, pairs)
            keys, n = np.unique(owners[is_common] * max(1, len(shared.value)) + places[is_common], return_counts=True)
            who, place = np.divmod(keys, max(1, len(shared.value)))
            n = n * copies[who]
            sides = ((who < targets, 1.0), (who >= targets, scale))
            sums = [np.bincount(who, n * _bits(n * held, shared.value[place, i], w), len(docs)) for i, (held, w) in enumerate(sides, 1)]
            origin = int(docs.min())
            rows = [(origin % buckets, origin, targets, len(docs), None, _packed(docs, *[s.astype(float) for s in sums]))]

            pairs, owners = pairs[~is_common], owners[~is_common]
            bucket = (pairs % buckets).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            bucket, owners, pairs = bucket[order], owners[order], pairs[order]
            numbers, first = np.unique(bucket, return_index=True)
            for number, i, j in zip(numbers.tolist(), first, np.append(first[1:], len(pairs))):
                steps = np.diff(owners[i:j], prepend=0)
                rows.append((number, origin, targets, int(j - i), _packed(pairs[i:j], copies[owners[i:j]], steps.astype(np.int32)), None))
            types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "origin", "targets", "size", "pairs", "docs"])

    return run


def _told(rows: list[tuple]) -> pa.Table:
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["origin", "size", "sums", "docs"])


def _score(scale: float):
    """Per document of a bucket: the logarithms of how often others have its pairs, added up for both models."""

    def run(bucket: pa.Table) -> pa.Table:
        rows = bucket.to_pylist()
        told = [(r["origin"], r["size"], None, r["docs"]) for r in rows if r["docs"]]
        rows = [r for r in rows if r["pairs"]]
        if not rows:
            return _told(told)
        parts = [_unpacked(r["pairs"], r["size"], np.int64, np.int64, np.int32) for r in rows]
        sizes = [r["size"] for r in rows]
        pairs, n = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        owners, batch = np.concatenate([np.cumsum(p[2]) for p in parts]), np.repeat(np.arange(len(rows)), sizes)
        del parts
        # Documents come in order, so they are numbered as they change.
        starts = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(batch, prepend=-1) != 0))
        docs = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(pairs)))
        owners, batch = owners[starts], batch[starts]
        held = owners < np.array([r["targets"] for r in rows])[batch]

        order = np.argsort(pairs, kind="stable")
        pairs, docs, n = pairs[order], docs[order], n[order]
        new = np.diff(pairs, prepend=~pairs[:1]) != 0
        runs = np.flatnonzero(new | (np.diff(docs, prepend=-1) != 0))
        n, docs, first = np.add.reduceat(n, runs), docs[runs], np.flatnonzero(new[runs])
        target, sums = held[docs], []
        for own, weight in ((n * target, 1.0), (n * ~target, scale)):
            whole = np.repeat(np.add.reduceat(own, first), np.diff(first, append=len(n)))
            sums.append(np.bincount(docs, n * _bits(own, whole, weight), len(starts)).astype(np.float32))
        # One row for each batch that the documents came from; most pairs are nobody else's and add nothing.
        some = np.flatnonzero((sums[0] != 0) | (sums[1] != 0))
        ends = np.searchsorted(batch[some], np.arange(len(rows) + 1))
        for row, i, j in zip(rows, ends, ends[1:]):
            if i < j:
                at = some[i:j]
                told.append((row["origin"], int(j - i), _packed(*[s[at] for s in sums], np.diff(owners[at], prepend=0).astype(np.int32)), None))
        return _told(told)

    return run


def _add_up(origin: pa.Table) -> pa.Table:
    """What all buckets say about the documents of one batch, per document."""
    rows = origin.to_pylist()
    docs, *sums = next(_unpacked(r["docs"], r["size"], np.int64, float, float) for r in rows if r["docs"])
    sums = [s.copy() for s in sums]
    for row in (r for r in rows if r["sums"]):
        *more, steps = _unpacked(row["sums"], row["size"], np.float32, np.float32, np.int32)
        for whole, part in zip(sums, more):
            whole[np.cumsum(steps)] += part
    return pa.table([pa.array(c) for c in (docs, *sums)], ["doc", *MODELS])


def _with_copies(docs: DataFrame) -> DataFrame:
    """(doc, text, target, copies): each document once. Texts are shuffled only if rows are repeated."""
    docs = docs.select("doc", "text", "target")
    if docs.groupBy("doc").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").isEmpty():
        return docs.withColumn("copies", F.lit(1).cast("long"))
    same = Window.partitionBy("doc")
    counted = docs.withColumns({"copies": F.count(F.lit(1)).over(same), "_rn": F.row_number().over(same.orderBy(F.desc("target")))})
    return counted.where("_rn = 1").drop("_rn")


def scored(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) of each row of ``docs`` (doc_id, text, target boolean).

    Losses are bits per pair of words; texts of fewer than two words, null ones
    included, have null losses and score. Rows with a null target belong to the
    background. Repeated rows get equal results, which the counts of none of them enter.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), F.xxhash64("doc_id", "text").alias("doc"))
    common, totals = common_pairs(docs)
    shared, scale = spark.sparkContext.broadcast(common), float(totals[0] / max(1, totals[1]))
    room = float(max(1, totals.sum()))  # unseen pairs share as much as all pairs there are

    dealt = _with_copies(docs).mapInArrow(_deal(shared, scale, int(totals.sum()) // BUCKET + 1), _DEALT)
    parts = dealt.groupBy("bucket").applyInArrow(_score(scale), _TOLD)
    sums = parts.groupBy("origin").applyInArrow(_add_up, "doc long, target double, background double")

    def loss(model: str, total: int, weight: float) -> Column:
        held = F.when(F.col("is_target") == (model == "target"), F.col("copies") * F.col("pairs")).otherwise(0)
        mean = F.coalesce(model, F.lit(0.0)) / (F.col("copies") * F.col("pairs"))
        return F.when(F.col("pairs") > 0, F.log2((total - held) * weight + room) - mean).alias(f"{model}_loss")

    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    found = docs.select("doc_id", "doc", F.col("target").alias("is_target"), n_words.alias("n_words")).join(sums, "doc", "left").withColumns(
        {"copies": F.count(F.lit(1)).over(Window.partitionBy("doc")), "pairs": F.nullif(F.greatest(F.col("n_words") - 1, F.lit(0)), F.lit(0))}
    )
    losses = [loss(m, int(t), w) for m, t, w in zip(MODELS, totals, (1.0, scale))]
    return found.select("doc_id", "n_words", *losses).withColumn("score", F.col("target_loss") - F.col("background_loss"))
