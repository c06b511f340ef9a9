"""A keyed table as a base snapshot with small layers of changes on top.

A small load writes only its own rows, as a new layer. Readers merge the layers
into the base as they read, and now and then the layers are folded into a new
base. So a load costs what it holds, and a reader sees the same table as if
every load had rewritten it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from alertlake.operators.store import latest_per_key, merge_batch
from alertlake.sinks.snapshots import committed_versions, snapshot_path, write_version


def _versions(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """The version up to which changes are in the base (0: none), and the layers after it."""
    base = max(committed_versions(spark, f"{root}/base"), default=0)
    return base, [v for v in committed_versions(spark, f"{root}/changes") if v > base]


def _merged(spark: SparkSession, root: str, initial: str, schema: str, order: list[Column], base: int, layers: list[int]) -> DataFrame:
    table = spark.read.schema(schema).parquet(snapshot_path(f"{root}/base", base) if base else initial)
    if not layers:
        return table
    changes = spark.read.schema(schema).parquet(*[snapshot_path(f"{root}/changes", v) for v in layers])
    untouched, merged = merge_batch(table, changes, order)
    return untouched.unionByName(merged.hint("rebalance", "event_date"))


def read_layers(spark: SparkSession, root: str, initial: str, schema: str, order: list[Column]) -> DataFrame:
    """The current table; ``initial`` is the table before the first change, ``order`` puts the latest row of a doc_id first."""
    return _merged(spark, root, initial, schema, order, *_versions(spark, root))


def add_layer(rows: DataFrame, root: str, version: int, initial: str, schema: str, order: list[Column], fold_after: int = 16) -> str:
    """Write the latest row per doc_id of ``rows`` as layer ``version``; a layer that exists stays as it is.

    Every ``fold_after`` layers, they become part of a new base, partitioned by event_date.
    """
    spark = rows.sparkSession
    base, layers = _versions(spark, root)
    if version > base and version not in layers:
        write_version(latest_per_key(rows, "doc_id", order), f"{root}/changes", version, known=layers)
        layers.append(version)
    if len(layers) >= fold_after:
        table = _merged(spark, root, initial, schema, order, base, layers)
        write_version(table, f"{root}/base", layers[-1], ["event_date"], rebalance=False, known=[])
    return snapshot_path(f"{root}/changes", version)
