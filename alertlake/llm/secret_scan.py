"""Secrets in texts: fixed patterns, and strings that stay incompressible in a sensitive context.

Three patterns (assign, access, hex) always count. Other long strings near
words such as "key" or "credential" are candidates. Each is compressed together
with the text around it, by a zstandard compressor primed with identifiers that
are common in the corpus. An identifier or path repeats known parts and adds
little to the compressed size. How much a random key adds depends on its
alphabet, its length and the text around it, so random strings of the same
length and alphabet are compressed in the same place: a candidate that adds
about as much as they do is reported.

A short name that the corpus never used before would add as much as a key. What
tells them apart is that names are made of words: strings whose letters follow
each other as letters do in the corpus are names, not keys.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import written

KINDS = ["assign", "access", "hex", "novel"]
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"(?ai:key|secret|token|credential|passw|auth|bearer|private|signature)")
#: Also right after the equals sign of an assignment, or after a line break written as backslash and n.
_STRING = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_.\\-])|(?<=\\)(?!n))[A-Za-z0-9+/_.-]{16,}={0,2}")
_BREAK = r"(?:[ \t]{0,80}\r?\n[ \t]{0,80}|(?:\\r)?\\n)"
#: From a string to the next line, if that is one string too; and the short last line of a wrapped key.
_NEXT = re.compile(rf"""["',]*{_BREAK}["']*(?=[A-Za-z0-9+/_.-]{{16,}}={{0,2}}["',]*(?:{_BREAK}|[ \t]*\Z))""")
_LAST = re.compile(rf"{_BREAK}[A-Za-z0-9+/]{{1,15}}={{0,2}}(?={_BREAK}-----END)")
#: Words joined by marks or capitals, without long digit runs: a name, not a key.
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_./-])[A-Za-z]{2,}(?:[_./-][A-Za-z]{2,}|(?<=[a-z])[A-Z][a-z]+)+[0-9]{0,4}(?![A-Za-z0-9_/-])")
#: Parts of a string that can be words.
_PART = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}")
#: Identifiers that prime the compressor, the commonest of the corpus; a dictionary of some 64 KB.
IDENTIFIERS = 2000
SHORTEST, BEFORE, AROUND = 16, 40, 400
#: Random strings that each candidate is held against.
DRAWS = 12
_RANGES = [digits, ascii_lowercase, ascii_uppercase]

_FOUND = "array<struct<start:int, kind:int, end:int, string:string, around:string>>"
_TYPE = pa.list_(pa.struct([
    ("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("string", pa.string()), ("around", pa.string())
]))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three fixed patterns, in order; kind is a place in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def candidates(text: str, fixed: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, str, str]]:
    """Long strings apart from the fixed spans, with the text around them.

    They start shortly after a sensitive word, or fill the lines right after such a string.
    """
    end = 0
    for word in _SENSITIVE.finditer(text):
        reach = word.end() + BEFORE + SHORTEST
        found = _STRING.search(text, max(end, word.end()), reach)
        while found:
            whole = _STRING.match(text, found.start())
            start, end = whole.span()
            following = _NEXT.match(text, end)
            if last := _LAST.match(text, end):
                end = last.end()
            if not any(s < end and start < e for s, _, e in fixed):
                around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
                yield start, 3, end, whole[0], around
            found = _STRING.match(text, following.end()) if following else _STRING.search(text, end, reach)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "kind", "end", "string", "around"]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            fixed = fixed_spans(text)
            spans = [(*s, None, None) for s in fixed] + list(candidates(text, fixed))
            rows.append([dict(zip(names, s)) for s in sorted(spans, key=lambda s: s[:2])])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _TYPE)], ["doc_id", "found"])


def alphabet(string: str) -> str:
    """Characters that a random string like this one draws from: hex digits, or whole ranges and the marks in use."""
    used = set(string.rstrip("="))
    for base in ("0123456789abcdef", "0123456789ABCDEF"):
        if used <= set(base):
            return base
    ranges = "".join(r for r in _RANGES if used & set(r))
    return ranges + "".join(sorted(used - set(ranges)))


def novelty(string: str, around: str, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that a string adds to the text around it, as a share of what the cheapest of some random strings adds."""
    context = around.encode()
    rng, characters = random.Random(string), alphabet(string)
    alone = len(compressor.compress(context))
    added, *drawn = (
        len(compressor.compress(context + s.encode())) - alone
        for s in (string, *("".join(rng.choices(characters, k=len(string))) for _ in range(DRAWS)))
    )
    return added / max(1, min(drawn))


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often identifiers and pairs of letters (lower case) occur, summed per batch."""
    for batch in batches:
        names, pairs = Counter(), np.zeros(26 * 26, np.int64)
        for text in batch.column("text"):
            text = text.as_py() or ""
            names.update(m[0] for m in _IDENTIFIER.finditer(text) if len(m[0]) >= 8)
            letters = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int64) - ord("a")
            left, right = letters[:-1], letters[1:]
            both = (left >= 0) & (left < 26) & (right >= 0) & (right < 26)
            pairs += np.bincount(left[both] * 26 + right[both], minlength=26 * 26)
        names.update({ascii_lowercase[i // 26] + ascii_lowercase[i % 26]: int(pairs[i]) for i in np.flatnonzero(pairs)})
        yield pa.RecordBatch.from_arrays([pa.array(names.keys(), pa.string()), pa.array(names.values(), pa.int64())], ["string", "n"])


class Spelling:
    """How surprising one letter is after another, in bits, given how often pairs of letters occur."""

    def __init__(self, pairs: dict[str, int]):
        counts = np.array([[pairs.get(a + b, 0) for b in ascii_lowercase] for a in ascii_lowercase], float)
        counts += 1e-3 * counts.sum(1, keepdims=True) + 1e-9
        self.bits = -np.log2(counts / counts.sum(1, keepdims=True))
        #: What a pair of random letters costs.
        self.mean, self.deviation = self.bits.mean(), self.bits.std()

    def is_name(self, string: str) -> bool:
        """Whether most of a string is made of parts that are spelt as words are; about one random string in a hundred is by chance."""
        parts = [p.lower() for p in _PART.findall(string)]
        bits = [self.bits[ord(a) - 97, ord(b) - 97] for p in parts for a, b in zip(p, p[1:])]
        if not bits or 10 * sum(map(len, parts)) < 6 * sum(map(str.isalnum, string)):
            return False
        return sum(bits) / len(bits) < self.mean - 2.5 * self.deviation / len(bits) ** 0.5 - 1e-6


def _judge(identifiers: list[str], spelling: Spelling, least: float):
    primer = "\n".join(identifiers).encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(primer) > 8 else None
        if words:
            words.precompute_compress(level=9)
        compressor = zstandard.ZstdCompressor(level=9, dict_data=words)

        def reported(span: dict) -> bool:
            return span["kind"] < 3 or (novelty(span["string"], span["around"], compressor) >= least and not spelling.is_name(span["string"]))

        for batch in batches:
            rows = [list(filter(reported, found)) for found in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _TYPE)], ["doc_id", "spans"])

    return run


def secret_spans(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """(doc_id, spans) of each row of ``docs`` (doc_id, text; more columns ignored).

    spans lists start, kind and end (code points, end exclusive) by start and
    kind. Null texts have none. ``least`` is the novelty, as a share of what
    random strings cost, from which a candidate is reported.
    """
    found = written(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id long, found {_FOUND}"), "secret-scan")
    usage = docs.select("text").mapInArrow(_usage, "string string, n long").groupBy("string").agg(F.sum("n").alias("n"))
    usage = written(usage, "secret-scan")
    pairs = {r.string: r.n for r in usage.where(F.length("string") == 2).collect()}  # 676 at most
    common = usage.where(F.length("string") > 2).orderBy(F.desc("n"), "string").limit(IDENTIFIERS).collect()
    judged = found.mapInArrow(_judge([r.string for r in common], Spelling(pairs), least), f"doc_id long, spans {_FOUND}")
    return judged.select("doc_id", F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))).alias("spans"))
