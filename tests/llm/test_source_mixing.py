import random

import pytest
from pyspark.sql import functions as F

from alertlake.llm import source_mixing as M

SCHEMA = "doc_id long, text string, source string"


def _rows(rng, n=400):
    """Invented documents: one source with most of them, one with a single long text, nulls and repeats."""
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(n)]
    return rows + [(n, "long " * 900, "d"), (n + 1, None, "a"), (n + 2, "", "e"), (None, "x y", "a"), rows[0], rows[0]]


def _shared_out(sizes, weights, share, repeats):
    """Targets by dealing out again and again until no source is above its limit."""
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights.get(s)}
    rest = share * sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / total >= repeats * sizes[s]}
        for s in full or open_:
            target[s] = repeats * sizes[s] if full else rest * weights[s] / total
        if not full:
            break
        rest, open_ = rest - sum(target[s] for s in full), open_ - full
    return target


@pytest.mark.parametrize("share", [0.5, 1.5, 3.0])
def test_each_source_gets_its_target(spark, share):
    rows = _rows(random.Random(3))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash"))
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 3.0, None: 1.0}
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mix = M.mixed(docs, given, share=share, block_words=64)
    got = M.words_taken(mix).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    target = _shared_out(sizes, weights, share, 2)
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    assert all(r.taken <= 2 * r.size for r in got)
    by_size = {sizes[s]: s for s in sizes}
    for size, source in by_size.items():
        mine = [r for r in got if r.source_size == size]
        assert all(abs(r.target - target[source]) < 1e-6 for r in mine)
        assert sum(r.taken for r in mine) == int(target[source] + 0.5)
        if mine and max(r.size for r in mine) > 0:  # nobody is taken twice before everybody is taken once
            assert min(r.taken // r.size for r in mine if r.size) >= max(-(-r.taken // r.size) for r in mine if r.size) - 1


def test_every_stretch_of_the_schedule_keeps_the_shares(spark):
    docs = spark.createDataFrame([(i, "w " * 100, "ab"[i % 2]) for i in range(200)], SCHEMA)
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mix = M.mixed(docs, weights, share=0.5, block_words=50).where("slot is not null")
    order = [r.source for r in mix.groupBy("slot", "source").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("n")).orderBy("slot").collect()]
    assert len(order) == 200
    assert all(abs(order[:n].count("a") - 0.75 * n) <= 3 for n in range(200))


def test_reruns_and_layouts_agree_and_odd_tables_work(spark):
    docs = spark.createDataFrame(_rows(random.Random(5), 100), SCHEMA)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    one, two = (sorted(map(str, M.mixed(d, weights, block_words=16).collect())) for d in (docs.coalesce(1), docs.repartition(7)))
    assert one == two
    assert M.mixed(docs.limit(0), weights).count() == 0
    unused = M.words_taken(M.mixed(docs, weights.limit(0)))
    assert unused.count() == docs.count() and unused.where("taken > 0").count() == 0
