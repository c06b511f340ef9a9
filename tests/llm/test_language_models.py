import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from alertlake.llm import language_models as M

SCHEMA = "doc_id long, text string, target boolean"


def _plain(rows):
    """Losses of each document, pair by pair, with its own pairs taken out of the model that holds them."""
    texts = {i: ((t or "").lower().split(), bool(target)) for i, t, target in rows}
    pairs = {i: Counter(zip(t, t[1:])) for i, (t, _) in texts.items()}
    whole = {side: sum((pairs[i] for i, (_, s) in texts.items() if s == side), Counter()) for side in (True, False)}
    total = {side: sum(c.values()) for side, c in whole.items()}
    losses = {}
    for i, (_, own_side) in texts.items():
        for side, scale in ((True, 1.0), (False, total[True] / max(1, total[False]))):
            rest = whole[side] - pairs[i] if side == own_side else whole[side]
            mass = sum(rest.values()) * scale + sum(total.values())
            bits = [-math.log2((rest[p] * scale + 1) / mass) for p in pairs[i].elements()]
            losses[i, side] = sum(bits) / len(bits) if bits else None
    return losses


@pytest.mark.parametrize("common", [0.005, 0.3, 2.0])
def test_losses_equal_plain_counting(spark, monkeypatch, common):
    """Invented texts over few words; with every share of pairs that counts as common."""
    monkeypatch.setattr(M, "COMMON", common)
    monkeypatch.setattr(M, "SAMPLED", 2)
    monkeypatch.setattr(M, "BUCKET", 300)
    monkeypatch.setattr(M, "DOCUMENTS", 7)
    rng = random.Random(2)
    style = lambda good: " ".join(rng.choice("One two three".split() if good else "one five six".split()) for _ in range(rng.randint(0, 40)))
    rows = [(i, style(i % 2), bool(i % 2) if i < 60 else None) for i in range(100)] + [(100, None, None), (101, "One", True)]
    found = {r.doc_id: r for r in M.scored(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 n", "2 pairs").repartition(3)).collect()}
    for (i, side), loss in _plain(rows).items():
        got = found[i].target_loss if side else found[i].background_loss
        assert got is loss is None or math.isclose(got, loss, rel_tol=1e-6)
    assert found[100].score is None and found[101].n_words == 1
    long = [i for i, t, _ in rows if len((t or "").split()) > 20]
    assert max(found[i].score for i in long if i % 2) < min(found[i].score for i in long if not i % 2)


def test_labels_without_meaning_give_no_signal(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    text = lambda: " ".join(words[min(int(rng.expovariate(0.005)), 2999)] for _ in range(100))
    rows = [(i, text(), rng.random() < 0.3) for i in range(600)]
    got = {r.doc_id: r.score for r in M.scored(spark.createDataFrame(rows, SCHEMA)).collect()}
    good, other = ([got[i] for i, _, t in rows if t == side] for side in (True, False))
    higher = sum((a > b) + (a == b) / 2 for a in good for b in other) / (len(good) * len(other))
    assert 0.4 < higher < 0.6


def test_rare_words_of_equal_length_tell_documents_apart(spark):
    rng = random.Random(3)
    common = " ".join(f"w{i}" for i in range(2500))
    rare = {good: [f"{'good' if good else 'evil'}{i:04}" for i in range(40)] for good in (True, False)}
    text = lambda good: " ".join(rng.choices(rare[good], k=30))
    rows = [(i, f"{common} {common}", None) for i in range(40)]
    rows += [(i, text(i % 2 == 0), True if i % 2 == 0 and i < 120 else None) for i in range(40, 160)]
    got = {r.doc_id: r.score for r in M.scored(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert max(got[i] for i in range(120, 160, 2)) < min(got[i] for i in range(121, 160, 2))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", True), (1, "a b c", True), (None, "a b", None)], SCHEMA)
    got = M.scored(docs).collect()
    assert sorted((str(r.doc_id), r.n_words) for r in got) == [("1", 3), ("1", 3), ("None", 2)]
    assert len({r.score for r in got if r.doc_id}) == 1
    assert M.scored(docs.limit(0)).count() == 0


def test_more_buckets_send_hardly_more():
    """What goes to the buckets of a large corpus and comes back follows the number of pairs, not of buckets."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(200)) for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc": [*range(1000)], "text": texts, "target": [i % 2 == 0 for i in range(1000)], "copies": [1] * 1000})
    content = lambda table: sum(len(v.as_py()) for c in table.columns if c.type == pa.binary() for v in c if v.is_valid)

    def sent(buckets):
        dealt = pa.Table.from_batches(M._deal(SimpleNamespace(value=np.zeros((0, 3), np.int64)), 1.0, buckets)([batch]))
        told = [M._score(1.0)(dealt.filter(pa.compute.equal(dealt["bucket"], b))) for b in range(buckets)]
        return content(dealt), sum(map(content, told))

    (few, _), (many, back) = sent(4), sent(200)
    assert many < 1.2 * few and back < many
