import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from alertlake.operators.store import latest_per_key
from alertlake.sinks.layers import add_layer, read_layers
from alertlake.sinks.snapshots import committed_versions

SCHEMA = "doc_id string, value long, load_id long, event_date date"


@pytest.mark.parametrize("fold_after", [2, 100])
def test_small_loads_write_little_and_read_as_one_table(spark, scratch_dir, fold_after):
    rng = random.Random(1)
    order = [F.desc("load_id"), F.desc("value")]
    row = lambda load: (f"d{rng.randint(0, 300)}", rng.randint(0, 9), load, date(2025, 3, rng.randint(1, 5)) if rng.random() < 0.9 else None)
    initial, root = f"{scratch_dir}/initial", f"{scratch_dir}/store"
    everything = [(f"d{i}", i, 0, date(2025, 3, 1)) for i in range(200)]
    spark.createDataFrame(everything, SCHEMA).write.parquet(initial)
    for version in range(1, 5):
        load = [row(version) for _ in range(12)]
        everything += load
        for rows in (load, load[:3]):  # a load that is sent again changes nothing
            layer = add_layer(spark.createDataFrame(rows, SCHEMA), root, version, initial, SCHEMA, order, fold_after)
        assert spark.read.parquet(layer).count() == len({r[0] for r in load})
        got = read_layers(spark, root, initial, SCHEMA, order).select("doc_id", "value", "load_id", "event_date")
        expected = latest_per_key(spark.createDataFrame(everything, SCHEMA), "doc_id", order)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert committed_versions(spark, f"{root}/base") == ([2, 4] if fold_after == 2 else [])
