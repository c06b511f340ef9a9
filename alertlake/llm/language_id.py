"""Language of a text in two steps: first the language family, then the language within it.

Texts become counts of hashed three-byte sequences. One linear support vector
machine per family separates it from the others; within a family, one machine
per pair of languages votes. The machines learn from a bounded sample of the
labelled documents and are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of common language codes; any other code belongs to the family "other".
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "pl", "cs", "uk", "bg", "sr", "hr", "sk"],
}
BINS = 4096
_LETTER = regex.compile(r"\p{L}")


def family(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), "other")


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences; all 0 for an empty text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761)
    counts = np.bincount(mixed >> np.uint32(20), minlength=BINS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def machine(rows: np.ndarray, positive: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss); the last one is the offset."""
    x = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], 1)
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        missing = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 0.2 * (x.T @ (share * y * missing) * 2 - 1e-4 * ahead)
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return weights


class Model:
    """Family machines and, per family, one machine for each pair of its languages."""

    def __init__(self, rows: np.ndarray, langs: list[str]):
        own, names = np.array([family(x) for x in langs]), np.array(langs)
        self.families = sorted(set(own))
        self.languages = {f: sorted(set(names[own == f])) for f in self.families}
        self.first = np.stack([machine(rows, own == f) for f in self.families])
        self.pairs = {}
        for f in self.families:
            for a, b in combinations(self.languages[f], 2):
                some = (names == a) | (names == b)
                self.pairs[a, b] = machine(rows[some], names[some] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and how sure it is (0 to 1); ``und`` without letters."""
        if not text or not _LETTER.search(text):
            return "und", 0.0
        x = np.append(features(text), np.float32(1))
        margins = self.first @ x
        best = int(margins.argmax())
        langs, sure = self.languages[self.families[best]], float(margins[best])
        if len(self.families) == 1:
            sure = 1.0
        votes = dict.fromkeys(langs, 0.0)
        for a, b in combinations(langs, 2):
            margin = float(self.pairs[a, b] @ x)
            votes[a if margin >= 0 else b] += 1 + 1e-3 * min(abs(margin), 100)
            sure = min(sure, abs(margin)) if len(langs) == 2 else sure
        return max(votes, key=votes.get), float(1 / (1 + np.exp(-4 * np.clip(sure, -50, 50))))


def trained(labelled: DataFrame, per_language: int = 1000) -> Model | None:
    """Learn from about ``per_language`` documents of each language of ``labelled`` (doc_id, text, lang).

    Documents are chosen by a hash of doc_id and text, so the sample is bounded
    and the same each time; repeated rows teach once. Texts without a letter
    teach nothing. Without any labelled text there is no model.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = F.lit(0.0)
    for row in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row.lang, F.lit(per_language / row["count"])).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, features binary").distinct().collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.features)))
    return Model(np.stack([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float32), [r.lang for r in rows])


def predicted(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) of each row of ``docs``, from text alone; ``und`` for null texts or without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) if shared.value else ("und", 0.0) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
