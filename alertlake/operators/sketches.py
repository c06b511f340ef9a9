"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each estimate is one aggregation whose per-task state is a fixed-size
sketch (HyperLogLog++, a frequent-items sketch, or a quantile summary), so
memory does not grow with the data and the partial states merge in a
single small reduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S


def approx_distinct_sources_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = df.where(F.col("detected_at").isNotNull() & (F.col("src_ip") != S.UNKNOWN_IP))
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("distinct_sources")
    )


def approx_distinct_iocs(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct indicators per protocol, plus one overall row (protocol NULL)."""
    rows = df.where(F.col("ioc").isNotNull())
    agg = rows.groupingSets([["protocol"], []], "protocol").agg(
        F.grouping_id().alias("gid"),
        F.approx_count_distinct("ioc", rsd).cast("double").alias("distinct_iocs"),
    )
    found = agg.where((F.col("gid") == 1) | F.col("protocol").isNotNull()).select("protocol", "distinct_iocs")
    # Grouping sets of no rows have no overall row: add a zero, which the real one absorbs.
    none = df.sparkSession.range(1).select(F.lit(None).cast("string").alias("protocol"), F.lit(0.0).alias("distinct_iocs"))
    return found.unionByName(none).groupBy("protocol").agg(F.max("distinct_iocs").alias("distinct_iocs"))


def approx_top_sources(
    df: DataFrame, min_share: float = 0.01, report_share: float = 0.0075, tracked: int = 10000
) -> DataFrame:
    """Sources sending at least ``min_share`` of all alerts, with estimated counts.

    A frequent-items sketch of ``tracked`` entries per task finds every source
    above ``min_share`` (at most 1 / min_share of them); those estimated at or
    above ``report_share`` are reported, which keeps out sources well below.
    """
    k = int(2 / min_share)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(CASE WHEN src_ip <> '{S.UNKNOWN_IP}' THEN src_ip END, {k}, {tracked})").alias("top"),
    )
    return (
        agg.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("src_ip"), F.col("t.count").cast("double").alias("events"), "n")
        .where(F.col("src_ip").isNotNull() & (F.col("events") >= F.col("n") * F.lit(report_share)))
        .select("src_ip", "events")
    )


def approx_source_count_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of alerts per source, plus the exact maximum (1.0)."""
    per_source = (
        df.where(F.col("src_ip") != S.UNKNOWN_IP).groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"))
    )
    qs = [0.5, 0.9, 0.99]
    agg = per_source.agg(
        F.percentile_approx("n", qs, accuracy).alias("v"), F.max("n").alias("top")
    )
    pairs = F.array(
        *[F.struct(F.lit(q).alias("quantile"), F.col("v")[i].cast("double").alias("value")) for i, q in enumerate(qs)],
        F.struct(F.lit(1.0).alias("quantile"), F.col("top").cast("double").alias("value")),
    )
    return agg.where(F.col("top").isNotNull()).select(F.inline(pairs))


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "ingest_seq") -> DataFrame:
    """Independent Bernoulli choice per row within each severity stratum.

    The choice hashes the row key with the seed, so the same seed picks the
    same rows whatever the partitioning or the number of executors.
    """
    buckets = 1_000_000
    pick = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return df.where(F.col("severity").isNotNull() & pick).select(key, "severity")
