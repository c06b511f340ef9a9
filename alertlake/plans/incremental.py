"""A daily severity count table kept current load by load.

The stored table holds two kinds of rows in one snapshot: counts per
(event_date, severity) and one marker row per applied load. Each step reads
the newest committed snapshot, picks the loads without a marker (oldest
first), counts their cleaned rows, adds them to the stored counts and writes
counts and markers together as the next snapshot. Because counts and markers
commit in the same write, a step that dies half-way leaves nothing behind,
and a rerun never applies a load twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.plans.cleaning import report_profile
from alertlake.sinks.snapshots import latest_snapshot, write_snapshot
from alertlake.sources.tables import read_path, table_path
from alertlake.session import run_dir

STATE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("events", T.LongType()),
        T.StructField("applied_load", T.LongType()),
    ]
)


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    path = latest_snapshot(spark, state_root)
    if path is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def load_counts(rows: DataFrame) -> DataFrame:
    cleaned = report_profile(rows, keep=["ingest_seq"])
    return (
        cleaned.where(F.col("event_date").isNotNull() & F.col("severity").isNotNull())
        .groupBy("event_date", "severity")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def apply_step(spark: SparkSession, raw: DataFrame, state_root: str, max_loads: int | None = None) -> bool:
    """Apply the oldest pending loads (all of them, or at most ``max_loads``).

    Returns False when no load was pending.
    """
    state = read_state(spark, state_root)
    applied = state.where(F.col("applied_load").isNotNull()).select(F.col("applied_load").alias("load_id"))
    pending = raw.select("load_id").distinct().join(applied, "load_id", "left_anti")
    if max_loads is not None:
        ids = [r["load_id"] for r in pending.orderBy("load_id").limit(max_loads).collect()]
        if not ids:
            return False
        batch = raw.where(F.col("load_id").isin(ids))
        new_markers = spark.createDataFrame([(i,) for i in ids], "load_id bigint")
    else:
        if pending.limit(1).count() == 0:
            return False
        batch = raw.join(pending, "load_id", "left_semi")
        new_markers = pending
    counts = (
        state.where(F.col("applied_load").isNull())
        .select("event_date", "severity", "events")
        .unionByName(load_counts(batch))
        .groupBy("event_date", "severity")
        .agg(F.sum("events").cast("bigint").alias("events"))
        .withColumn("applied_load", F.lit(None).cast("bigint"))
    )
    markers = applied.unionByName(new_markers).select(
        F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("int").alias("severity"),
        F.lit(None).cast("bigint").alias("events"),
        F.col("load_id").alias("applied_load"),
    )
    write_snapshot(counts.unionByName(markers), state_root)
    return True


def apply_pending_loads(spark: SparkSession, rows_path: str, state_root: str, max_loads: int | None = None, growth: int = 1) -> int:
    """Apply every pending load of the raw rows at ``rows_path``; returns the steps taken.

    The first step takes at most ``max_loads`` (all, if not given), each later one up to ``growth`` times as many
    as the one before. Every step reads the rows again, so a long backlog needs a growth over 1.
    """
    raw = read_path(spark, rows_path, "alert_rows")
    steps = 0
    while apply_step(spark, raw, state_root, max_loads and max_loads * growth**steps):
        steps += 1
    return steps


def daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return (
        read_state(spark, state_root)
        .where(F.col("applied_load").isNull())
        .select("event_date", "severity", "events")
    )


def applied_loads(spark: SparkSession, state_root: str) -> DataFrame:
    return read_state(spark, state_root).where(F.col("applied_load").isNotNull()).select(
        F.col("applied_load").alias("load_id")
    )


def incremental_daily_counts(spark: SparkSession, tables_dir: str, loads_per_step: int = 5) -> DataFrame:
    """Apply the loads a few at a time at first, then in growing steps, oldest
    first, run again as a restart would (finding nothing pending), and return
    the stored table."""
    state_root = run_dir(spark, "incremental_daily_counts")
    rows = table_path(tables_dir, "alert_rows")
    apply_pending_loads(spark, rows, state_root, max_loads=loads_per_step, growth=2)
    apply_pending_loads(spark, rows, state_root, max_loads=loads_per_step, growth=2)
    return daily_counts(spark, state_root)


def _reference_sql() -> str:
    from alertlake.plans.cleaning import CLEANED_ALERTS_SQL

    return (
        f"WITH cleaned AS ({CLEANED_ALERTS_SQL})\n"
        "SELECT event_date, severity, count(*) AS events FROM cleaned\n"
        "WHERE event_date IS NOT NULL AND severity IS NOT NULL GROUP BY event_date, severity"
    )


INCREMENTAL_DAILY_COUNTS_SQL = _reference_sql()
