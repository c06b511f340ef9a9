import math
import random
import re
from collections import Counter

import pytest

from alertlake.llm import lexical_search as L


def _words(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold)


def _plain(docs, items, k):
    """Every document scored for every item, word by word."""
    bags = [(i, Counter(_words(t))) for i, t in docs if _words(t)]
    n_docs, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    rows = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                for w in _words(text) if w in bag
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return rows


def _made_up(rng):
    """Invented texts over few words, so that items share most of theirs and scores tie."""
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "a_b", "x1-Y2"]
    text = lambda most: " ".join(vocabulary[min(int(rng.expovariate(0.1)), 64)] for _ in range(rng.randint(0, most)))
    docs = [(i, text(80)) for i in range(300)] + [(300, None), (301, ""), (302, "W1 w1\x00W1"), (None, "w1 w2 w3"), (303, "w1 " * 3000)]
    items = [(i, text(40)) for i in range(30)] + [(30, "w1"), (31, None), (32, "?!"), (33, "nowhere"), (34, "w1 w1 w1 W2"), (34, "w1 w1 w1 W2"), (None, "w5")]
    return docs, items


@pytest.mark.parametrize("words_per_block", [100_000, 20])
def test_ranking_equals_plain_scoring(spark, words_per_block):
    docs, items = _made_up(random.Random(2))
    got = L.ranked(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 score").repartition(5),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 rank"), 20, words_per_block,
    ).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == _plain(docs, items, 20)


def test_shared_words_are_added_once():
    common = {i: 1 for i in range(64)}
    queries = [Counter({**common, 100 + i: 1}) for i in range(50)]
    sums = L.SharedSums(queries)
    assert len(sums.steps) < 64 + 50 * 7  # apart, they take 50 * 64 additions


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.ranked(docs.limit(0), items).collect() == []
    assert L.ranked(docs, items.limit(0)).collect() == []
