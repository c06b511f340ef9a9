import random
import re

import numpy as np

from alertlake.llm import personal_data as P

#: The fixed patterns as plain expressions, and what a match must fulfil.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _fits(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text):
    return sorted(
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if _fits(kind, m[0])
    )


def test_fixed_spans_equal_plain_expressions():
    rng = random.Random(8)
    # Made-up addresses and numbers, cut and joined at random.
    parts = ["a.b@c.example.com", "@", ".", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 555-0100", "+", " ",
             "-", "12", "007", "é", "x_y", "%", "a@b", "5500-0000-0000-0004", "1.2.3.4.5.6.7.8", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert P.fixed_spans(text) == _plain(text), text


def test_long_runs_are_linear():
    assert P.fixed_spans("a" * 2_000_000 + "@" + "1" * 2_000_000) == []
    assert len(P._spans("7 " * 300_000)) == 0


def test_zeros_may_lead_the_parts_of_an_address():
    text = "0" * 5000 + "1.1.1.1 and 1.1.1." + "0" * 5000 + "256"
    assert P.fixed_spans(text) == [(0, 1, 5007)]


def test_voting_finds_reliable_labelers():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.stack([rng.random(20_000) < p for p in (0.95, 0.9, 0.7)], 1)
    seen, counts = np.unique(np.where(right, truth[:, None], ~truth[:, None]).astype(int), axis=0, return_counts=True)
    likely, table = P.reliabilities(seen, counts)
    assert np.allclose(table[1, :, P.YES], [0.95, 0.9, 0.7], atol=0.05)
    assert (likely > 0.5).tolist() == [bool(s[0] & (s[1] | s[2])) for s in seen]  # the best one needs a second


def test_rows(spark):
    texts = [None, "", "clean text of 2024, version 1.2", "mail x.y@mail.example.com or +1 (555) 555-0100 é"] * 3
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in P.personal_spans(docs).collect()}
    assert got == {i: [(k, s, e) for s, k, e in _plain(t or "")] for i, t in enumerate(texts)}
    clean = {r.doc_id: r.text for r in P.without_personal_data(docs).collect()}
    assert clean[3] == "mail <EMAIL> or <PHONE> é" and [clean[i] for i in range(3)] == texts[:3]
    assert P.without_personal_data(docs.limit(0)).schema == docs.schema
