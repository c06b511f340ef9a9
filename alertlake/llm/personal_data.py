"""Personal data in texts: fixed patterns, and looser spans judged by weak supervision.

Four patterns (email, ip, card, phone) always count. Looser candidates, such as
numbers written without their usual marks or spelled-out addresses, need a
verdict. Labelers vote on every span, the fixed ones included:

* shape: is it grouped like such data,
* check: does its digit count or check digit fit,
* words: a gazetteer of words around it that speak for or against,
* company: does it stand next to a span of a fixed pattern.

Each labeler says yes, no or nothing. Expectation-maximisation over the counts
of vote patterns estimates how reliable each one is, without any labelled
text; its verdicts then train a logistic classifier on votes and kind, which
decides on the looser candidates. Vote patterns are few whatever the size of
the corpus, so only their counts reach Spark's driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import written

KINDS = ["email", "ip", "card", "phone"]
NO, YES, SILENT = 0, 1, 2
LABELERS = ["shape", "check", "words", "company"]

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digits are taken whole, so a long run of them is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
# A number of 9 to 19 digits with marks between, and no further digits next to it.
_LOOSE_NUMBER = re.compile(
    r"(?<![0-9A-Za-z+(.-])(?<![0-9][\x20().\-/])(?<![0-9][\x20().\-/]{2})"
    r"\(?[0-9](?:[\x20().\-/]{0,2}[0-9]){8,18}(?![A-Za-z]|[\x20().\-/]{0,2}[0-9])"
)
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63} ?[(\[]dot[)\]] ?[A-Za-z]{2,24}")
_GROUPED = re.compile(r"\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,4}(?:[ -][0-9]{3,4})?")

#: Words near a span that speak for personal data, and words that speak for other numbers.
FOR_WORDS = re.compile(
    r"(?i)\b(phone|tel|telephone|call|mobile|fax|mail|email|contact|card|visa|telefon|handy|karte|kontakt|carte|courriel|correo|tarjeta)\b"
)
AGAINST_WORDS = re.compile(r"(?i)\b(id|isbn|issn|order|invoice|version|rfc|serial|sku|ref|page|art|no|nr)\b")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses left to right. The part before each @ is read backwards, so long runs without one cost nothing."""
    end = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            end = host.end()
            yield start, end


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the four fixed patterns, in order; kind is a place in ``KINDS``."""
    spans = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]  # any number of zeros may lead
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def loose_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates apart from the fixed spans."""
    found = []
    if _DIGIT.search(text):
        found += [(m.start(), 2 if len(_digits(m[0])) > 15 else 3, m.end()) for m in _LOOSE_NUMBER.finditer(text)]
    if "dot" in text:
        found += [(m.start(), 0, m.end()) for m in _LOOSE_EMAIL.finditer(text)]
    taken = sorted((s, e) for s, _, e in fixed)
    free, i, reach = [], 0, 0
    for start, kind, end in sorted(found):
        while i < len(taken) and taken[i][0] < end:
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= start:
            free.append((start, kind, end))
    return free


def votes(text: str, span: tuple[int, int, int], fixed: bool, starts: np.ndarray) -> int:
    """The labelers' votes on a span and its kind as one number; ``starts``: where fixed spans start."""
    start, kind, end = span
    found = text[start:end]
    around = text[max(0, start - 40) : start] + "\n" + text[end : end + 20]
    shape = YES if fixed or kind == 0 or _GROUPED.fullmatch(found) else NO
    digits = _digits(found)
    check = SILENT if kind < 2 else YES if (_passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15) else NO
    words = YES if FOR_WORDS.search(around) else NO if AGAINST_WORDS.search(around) else SILENT
    close = np.searchsorted(starts, end + 80) - np.searchsorted(starts, start - 80) - fixed
    code = kind
    for vote in (shape, check, words, YES if close > 0 else SILENT):
        code = code * 3 + vote
    return code


_FOUND = "array<struct<start:int, kind:int, end:int, votes:int, fixed:boolean>>"
_FOUND_TYPE = pa.list_(pa.struct(
    [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("votes", pa.int32()), ("fixed", pa.bool_())]
))


def _spans(text: str) -> list[tuple[int, int, int, int, bool]]:
    fixed = fixed_spans(text)
    starts = np.array([s for s, _, _ in fixed])
    spans = [(*s, votes(text, s, True, starts), True) for s in fixed]
    return sorted(spans + [(*s, votes(text, s, False, starts), False) for s in loose_spans(text, fixed)])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "kind", "end", "votes", "fixed"]
    for batch in batches:
        found = [[dict(zip(names, s)) for s in _spans(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND_TYPE)], ["doc_id", "found"])


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (one a row) and how often each occurs.

    Returns how likely each pattern marks personal data, and per class and
    labeler how likely each vote is.
    """
    likely = np.clip(0.5 + 0.3 * ((patterns == YES).sum(1) - 2.0 * (patterns == NO).sum(1)), 0.05, 0.95)
    table = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weights = np.stack([1 - likely, likely]) * counts
        for vote in range(3):
            table[:, :, vote] = weights @ (patterns == vote) + 0.5
        table /= table.sum(2, keepdims=True)
        prior = np.log((weights.sum(1) + 1) / (counts.sum() + 2))
        score = prior[:, None] + sum(np.log(table[:, j, patterns[:, j]]) for j in range(patterns.shape[1]))
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return likely, table


def _features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes by labeler, and one-hot votes and kind, of vote numbers."""
    patterns = np.stack([codes // 3**i % 3 for i in range(len(LABELERS) - 1, -1, -1)], 1)
    kind = np.eye(len(KINDS))[codes // 3 ** len(LABELERS)]
    return patterns, np.concatenate([np.eye(3)[patterns].reshape(len(codes), -1), kind], 1)


def accepted_votes(found: DataFrame, least: float = 0.9) -> list[int]:
    """Vote numbers that the classifier takes for personal data, learnt from all spans of ``found``."""
    rows = found.select(F.explode("found.votes").alias("votes")).groupBy("votes").count().collect()
    if not rows:
        return []
    codes, counts = (np.array(x) for x in zip(*sorted(map(tuple, rows))))
    patterns, features = _features(codes)
    likely, _ = reliabilities(patterns, counts)
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(3000):
        predicted = 1 / (1 + np.exp(-features @ weights))
        weights += 2.0 * (features.T @ (share * (likely - predicted)) - 1e-5 * weights)
    return [int(c) for c, p in zip(codes, 1 / (1 + np.exp(-features @ weights))) if p >= least]


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of each row of ``docs`` (doc_id, text; more columns ignored).

    spans lists start, kind, end (code points, end exclusive) and fixed (a
    fixed pattern matched), by start and kind. Null texts have none.
    """
    found = written(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, found {_FOUND}"), "personal-data")
    taken = accepted_votes(found)
    return found.select(
        "doc_id", F.filter("found", lambda s: s.fixed | s.votes.isin(taken)).alias("spans")
    )


def redacted(text: str, taken: frozenset[int]) -> str:
    """The text with each span of personal data replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    parts, end = [], 0
    for start, kind, stop, code, fixed in _spans(text):
        if fixed or code in taken:
            if start >= end:
                parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
            end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay."""
    found = docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_find, f"doc_id long, found {_FOUND}")
    taken = frozenset(accepted_votes(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if (t := x.as_py()) is None else redacted(t, taken) for x in batch.column(at)], pa.string())
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
