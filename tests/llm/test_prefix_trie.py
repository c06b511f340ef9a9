import hashlib
import random

import pytest

from alertlake.llm import prefix_trie as P

TURNS = "conv_id long, turn long, role string, text string"


def _plain(conversations):
    """Figures of every node, from all beginnings of all conversations. ``conversations``: turns per conv_id."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        rows.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(p) == len(path) + 1 for p in below), sum(not any(q[:-1] == p for q in below if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def _trie(spark, conversations, **parameters):
    turns = [(c, i * 2, role, text) for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = P.prefix_trie(spark.createDataFrame(turns, TURNS).selectExpr("*", "1 depth").repartition(4), ids, **parameters).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def _made_up(rng, n=120):
    """Invented conversations that follow earlier ones for some turns, part inside and between blocks, or repeat them."""
    found = {0: [], 1: [("user", "hi"), ("assistant", "é" * 5)]}
    for c in rng.sample(range(2, 1000), n):
        start = rng.choice(list(found.values()))
        kept = start[: rng.randint(0, len(start))] if rng.random() < 0.7 else start
        found[c] = kept + [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "日本語"])) for _ in range(rng.randint(0, 5) * (rng.random() < 0.6))]
    return found


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_equal_all_beginnings(spark, block_turns):
    made_up = _made_up(random.Random(block_turns))
    assert _trie(spark, made_up, block_turns=block_turns) == _plain(made_up)


def test_long_shared_conversations(spark):
    """Invented: many copies of one long conversation, of which two leave it late."""
    base = [("user", f"turn {i}") for i in range(50)]
    made_up = {c: base for c in range(100, 140)} | {7: base[:33] + [("user", "other")], 900: base + [("user", "more")]}
    assert _trie(spark, made_up) == _plain(made_up)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(5, None, "user", "first"), (5, 1, None, None), (5, 1, "user", "b"), (5, 1, "user", "b"), (None, 1, "user", "x")]
    turns, ids = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(5,), (None,)], "conv_id long")
    expected = _plain({5: [("user", "first"), ("", ""), ("user", "b"), ("user", "b")]})
    assert set(map(tuple, P.prefix_trie(turns, ids).collect())) == expected
    assert P.prefix_trie(turns.limit(0), ids.limit(0)).collect() == []
    assert set(map(tuple, P.prefix_trie(turns.limit(0), ids).collect())) == _plain({5: []})
