"""Data-quality checks over raw alert rows: column profiles, quarantine,
conflicting and exact repeats, late arrivals and unreadable levels.

The validity rules are those of the report profile, so a row this module
passes is a row the report cleaning can fully use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C


def _invalid_rule(name: str) -> Column | None:
    c = F.col(name)
    if name == "detected_at":
        return C.lenient_timestamp(c).isNull()
    if name in ("src_port", "dst_port"):
        return C.port_or_null(c).isNull()
    if name in ("src_ip", "dst_ip"):
        return F.regexp_extract(c, S.IPV4_PATTERN, 0) == ""
    if name == "threat_level":
        return C.severity_value(c).isNull()
    if name == "threat_category":
        return ~c.isin(*S.CATEGORY_LABELS.keys())
    return None


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """One row per raw field: NULLs, blank values and values the report profile cannot use.

    All 33 counts come from one aggregation over one scan, then unpivot.
    """
    aggs = []
    for name in S.RAW_FIELDS:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(c.isNotNull() & c.rlike(r"^\s*$")).alias(f"{name}__blank"))
        rule = _invalid_rule(name)
        invalid = F.count_if(c.isNotNull() & rule) if rule is not None else F.lit(0).cast("bigint")
        aggs.append(invalid.alias(f"{name}__invalid"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"{n}__null").alias("null_count"),
                F.col(f"{n}__blank").alias("blank_count"),
                F.col(f"{n}__invalid").cast("bigint").alias("invalid_count"),
            )
            for n in S.RAW_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def failed_checks(df: DataFrame) -> Column:
    """Names of failed checks, in order: bad_time, bad_level, bad_source."""
    bad_time = C.lenient_timestamp("detected_at").isNull()
    bad_level = F.col("threat_level").isNotNull() & C.severity_value("threat_level").isNull()
    bad_source = F.coalesce(F.regexp_extract("src_ip", S.IPV4_PATTERN, 0) == "", F.lit(True))
    checks = F.array(
        F.when(bad_time, F.lit("bad_time")),
        F.when(bad_level, F.lit("bad_level")),
        F.when(bad_source, F.lit("bad_source")),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def with_reasons(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reasons", failed_checks(raw))


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one check, with the reasons."""
    return with_reasons(raw).where(F.size("reasons") > 0)


def passing(raw: DataFrame) -> DataFrame:
    return with_reasons(raw).where(F.size("reasons") == 0).drop("reasons")


def conflicting_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids whose rows differ in at least one raw field (NULL equal only to NULL)."""
    version = F.struct(*S.RAW_FIELDS)
    return (
        raw.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .where(F.col("versions") > 1)
    )


def exact_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all eleven raw fields; arrival columns ignored."""
    return (
        raw.groupBy(*S.RAW_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies", "last_seq", "event_id")
    )


def late_arrival_summary(cleaned_with_arrival: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per detection day: events, those arriving more than ``late_seconds`` late, longest delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("detected_at"), F.col("received_at"))
    return (
        cleaned_with_arrival.where(F.col("detected_at").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).alias("late_events"),
            F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def unparsed_threat_levels(raw: DataFrame) -> DataFrame:
    """Non-null level texts that yield no severity, with their row counts."""
    return (
        raw.where(F.col("threat_level").isNotNull() & C.severity_value("threat_level").isNull())
        .groupBy("threat_level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
