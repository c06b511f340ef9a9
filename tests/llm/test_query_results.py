"""What the corpus queries return for whole tables, against plain versions that take one text at a time."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import tiktoken

from alertlake.llm import queries as Q
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
BLANK_PARTED = r"[^\x20\x09-\x0D]+"


def _rows(folder, table):
    return pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet")).to_pylist()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _returned(spark, query, folder, columns):
    return Counter(map(tuple, query(spark, data_dir(folder)).select(*columns).collect()))


def _listed(kinds, spans):
    return ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in sorted(spans))


def _check_spans(spark, query, folder, kinds, plain):
    """Counts and digest equal ``plain``; the span list is in order and holds every one of its spans."""
    names = [f"n_{k}" for k in kinds]
    docs = _rows(folder, "documents")
    expected, texts = Counter(), defaultdict(list)
    for d in docs:
        spans = plain(d["text"] or "")
        counts = Counter(k for _, k, _ in spans)
        digest = _sha(_listed(kinds, spans))
        expected[(d["doc_id"], *(counts[i] for i in range(len(kinds))), digest)] += 1
        texts[d["doc_id"], digest].append(_listed(kinds, spans))
    rows = query(spark, data_dir(folder)).collect()
    assert Counter((r.doc_id, *(r[n] for n in names), r.base_sha256) for r in rows) == expected
    for r in rows:
        listed = r.spans.split(",") if r.spans else []
        assert set(filter(None, texts[r.doc_id, r.base_sha256][0].split(","))) <= set(listed)
        assert [int(s.split(":")[1]) for s in listed] == sorted(int(s.split(":")[1]) for s in listed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_groups(spark, folder):
    sets = defaultdict(set)
    for d in _rows(folder, "documents"):
        words = re.findall(BLANK_PARTED, _lower(d["text"]))
        shingles = frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()
        sets[shingles].add(d["doc_id"])
    nodes = list(sets)
    holders = defaultdict(list)
    for i, shingles in enumerate(nodes):
        for s in shingles:
            holders[s].append(i)
    group = list(range(len(nodes)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, shingles in enumerate(nodes):
        for j, both in Counter(j for s in shingles for j in holders[s] if j < i).items():
            if 100 * both >= 85 * (len(shingles) + len(nodes[j]) - both):
                group[top(i)] = top(j)
    smallest = {}
    for i, shingles in enumerate(nodes):
        if shingles:
            ids = [d for d in sets[shingles] if d is not None]
            smallest[top(i)] = min([smallest.get(top(i), float("inf")), *ids])
    expected = {
        (d, len(shingles), smallest[top(i)] if shingles else d)
        for i, shingles in enumerate(nodes) for d in sets[shingles] if d is not None
    }
    rows = Q.near_duplicate_groups(spark, data_dir(folder)).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_contaminated_documents(spark, folder):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for item in _rows(folder, "benchmark"):
        words = words_of(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    expected = Counter()
    for d in _rows(folder, "documents"):
        words, hit, items = words_of(d["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[d["doc_id"], len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)] += 1
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert _returned(spark, Q.contaminated_documents, folder, columns) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets(spark, folder):
    assign = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]

    _check_spans(spark, Q.secrets, folder, ["assign", "access", "hex"], plain)


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_personal_data_spans(spark, folder):
    digits = lambda text: re.sub("[^0-9]", "", text)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    plain = lambda text: [(m.start(), k, m.end()) for k, (p, fits) in enumerate(rules) for m in re.finditer(p, text) if fits(m[0])]
    _check_spans(spark, Q.personal_data_spans, folder, ["email", "ip", "card", "phone"], plain)


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_quality(spark, folder):
    expected = Counter()
    for d in _rows(folder, "documents"):
        text = d["text"] or ""
        words = re.findall(BLANK_PARTED, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        found = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(5)})
        lines = [x for x in text.split("\n") if re.search(BLANK_PARTED, x)]
        expected[(
            d["doc_id"], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, len(words) < 10 or 100 * repeated > 20 * len(words),
        )] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert _returned(spark, Q.document_quality, folder, columns) == expected
    assert Q.document_quality(spark, data_dir(folder)).where("base_failed and kept").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_documents(spark, folder):
    with open(Q.ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for d in _rows(folder, "documents"):
        ids = plain.encode_ordinary(d["text"] or "")
        expected[d["doc_id"], len(ids), _sha(b"".join(i.to_bytes(4, "little") for i in ids)), _sha(d["text"] or "")] += 1
    assert _returned(spark, Q.encoded_documents, folder, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_languages(spark, folder):
    docs = _rows(folder, "documents")
    held_out = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
    rows = Q.document_languages(spark, data_dir(folder)).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((d["doc_id"], held_out(d["doc_id"])) for d in docs)
    assert all(0 <= r.score <= 1 for r in rows)
    langs = {(d["doc_id"], d["lang"]) for d in docs if d["text"]}
    judged = [(r.doc_id, r.lang_pred) in langs for r in rows if r.held_out and r.lang_pred != "und"]
    assert sum(judged) >= 0.9 * len(judged)
