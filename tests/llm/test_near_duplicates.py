import random

import numpy as np

from alertlake.llm import near_duplicates as N


def _brute(rows, k, percent):
    """Components by comparing all pairs of word sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {(r[0], len(s), c) for r, s, c in zip(rows, sets, label)}


def _made_up_corpus():
    """Invented texts: unrelated ones, exact copies, and many edits of one text around the threshold."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    base = [rng.choice(words) for _ in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 200))) for _ in range(40)]
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[: rng.choice([150, 150, 140, 120])]))
    texts += [texts[0], texts[0].upper(), "", " \n\t", None, "one", "One", "two words", "Été été"]
    order = rng.sample(range(1000), len(texts))
    return list(zip(order, texts))


def test_components_equal_all_pairs(spark):
    rows = _made_up_corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    for k, percent in ((3, 85), (5, 80)):
        got = N.near_duplicates(docs, k, percent).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _brute(rows, k, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_lose_no_link(spark):
    rows = _made_up_corpus()
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string")
    got = N.near_duplicates(docs, 3, 85).collect()
    assert len(got) == 3 * len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _brute(rows, 3, 85)


def test_pairs_on_both_sides_of_the_near_boundary_are_linked(spark):
    """Invented texts: a large group, and similar pairs of which one text is just nearer to the group than NEAR."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(300):
        changed = set(rng.sample(range(150), rng.randint(0, 6)))
        rows.append((i, " ".join(f"c{i}x{j}" if j in changed else w for j, w in enumerate(base))))
    for i in range(300, 460, 2):
        own = rng.sample(base, 82) + [f"p{i}x{j}" for j in range(78)]
        rows += [(i, " ".join(own[:150])), (i + 1, " ".join(own[10:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in N.near_duplicates(docs, 1, 85).collect()}
    assert got == _brute(rows, 1, 85)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "alone here"), (4, "a b c d e f")]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("3", "3", True), ("3", "3", True), ("4", "3", False), ("None", "3", False), ("None", "None", False),
    ]
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimate_follows_similarity():
    flips, factors = N._hash_parameters(N.REGISTERS)
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    for shared in (200, 500, 900):
        a, b = pool[:1000], pool[1000 - shared : 2000 - shared]
        sketches = [N.registers_of(np.unique(s), flips, factors)[None] for s in (a, b)]
        estimate = N.joint_similarity(*sketches, np.array([1000.0]), np.array([1000.0]))[0]
        assert abs(estimate - shared / (2000 - shared)) < 0.1
