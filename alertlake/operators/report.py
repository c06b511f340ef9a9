"""Report and dashboard aggregations over cleaned alerts.

All inputs are report-profile rows (see ``alertlake.plans.cleaning``).
Every grouped result first drops a NULL key, so a missing value never
forms a group of its own. Top-k results use ``orderBy(...).limit(k)``,
which Spark plans as a partial top-k per task plus one small merge, and
only then number the (at most k) surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C


def is_critical(threshold: int = S.CRITICAL_THRESHOLD) -> Column:
    return F.col("severity") <= threshold


def critical_count(threshold: int = S.CRITICAL_THRESHOLD) -> Column:
    return F.count_if(is_critical(threshold))


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows by ``order`` and number them from 1."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def filter_critical(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    return df.where(is_critical(threshold))


def report_scalars(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """Row count, time span, distinct sources and destinations, critical count."""
    return df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        F.count_distinct("src_ip").alias("distinct_sources"),
        F.count_distinct("dst_ip").alias("distinct_destinations"),
        critical_count(threshold).alias("critical_events"),
    )


def severity_distribution(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("severity").isNotNull())
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("severity", C.severity_label("severity").alias("label"), "events")
    )


def severity_share(df: DataFrame) -> DataFrame:
    """Percentage per severity of all rows with a known severity (unrounded)."""
    counts = df.where(F.col("severity").isNotNull()).groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    # One row per severity value (at most ten), so an unpartitioned window is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("severity", (F.lit(100.0) * F.col("n") / total).alias("share"))


def protocol_stats(df: DataFrame) -> DataFrame:
    """Per protocol: rows with an event id, mean and worst (minimum) severity, worst first."""
    stats = (
        df.where(F.col("protocol").isNotNull())
        .groupBy("protocol")
        .agg(
            F.count("event_id").alias("events"),
            F.avg("severity").alias("mean_severity"),
            F.min("severity").alias("worst_severity"),
        )
    )
    # Ranking runs over one row per protocol (a small vocabulary), after the
    # aggregation has collapsed the alerts.
    w = Window.orderBy(F.col("worst_severity").asc_nulls_last(), F.col("protocol"))
    return stats.withColumn("rank", F.row_number().over(w))


def protocol_risk(df: DataFrame) -> DataFrame:
    """Mean severity per protocol, mildest (highest mean) first."""
    stats = (
        df.where(F.col("protocol").isNotNull() & F.col("severity").isNotNull())
        .groupBy("protocol")
        .agg(F.avg("severity").alias("mean_severity"))
    )
    # One row per protocol, as in protocol_stats.
    w = Window.orderBy(F.col("mean_severity").desc(), F.col("protocol"))
    return stats.withColumn("rank", F.row_number().over(w))


def hourly_trend(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("hour", C.hour_label("hour").alias("label"), "events")
    )


def weekday_trend(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("detected_at").isNotNull())
        .groupBy(C.weekday_number("detected_at").alias("weekday_no"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("weekday_no", C.weekday_label("weekday_no").alias("label"), "events")
    )


def top_sources(df: DataFrame, k: int = 10) -> DataFrame:
    counts = df.groupBy("src_ip").agg(F.count(F.lit(1)).alias("events"))
    return rank_top(counts, [F.col("events").desc(), F.col("src_ip")], k).select("rank", "src_ip", "events")


def top_destinations(df: DataFrame, k: int = 10, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    counts = df.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("events"), critical_count(threshold).alias("critical_events")
    )
    return rank_top(counts, [F.col("events").desc(), F.col("dst_ip")], k).select(
        "rank", "dst_ip", "events", "critical_events"
    )


def top_critical_threats(df: DataFrame, k: int = 5, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    counts = (
        filter_critical(df, threshold)
        .where(F.col("threat_name").isNotNull())
        .groupBy("threat_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return rank_top(counts, [F.col("events").desc(), F.col("threat_name")], k).select(
        "rank", "threat_name", "events"
    )


def top_talker_pairs(df: DataFrame, k: int = 20) -> DataFrame:
    counts = (
        df.where((F.col("src_ip") != S.UNKNOWN_IP) & (F.col("dst_ip") != S.UNKNOWN_IP))
        .groupBy("src_ip", "dst_ip")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("threat_name").alias("distinct_threats"))
    )
    return rank_top(counts, [F.col("events").desc(), F.col("src_ip"), F.col("dst_ip")], k).select(
        "rank", "src_ip", "dst_ip", "events", "distinct_threats"
    )


def daily_severity_counts(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    return (
        df.where(F.col("event_date").isNotNull() & F.col("severity").isNotNull())
        .groupBy("event_date", "severity")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("critical", F.col("severity") <= threshold)
    )


def weekday_hour_heatmap(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    return (
        df.where(F.col("detected_at").isNotNull())
        .groupBy(C.weekday_number("detected_at").alias("weekday_no"), F.col("hour"))
        .agg(F.count(F.lit(1)).alias("events"), critical_count(threshold).alias("critical_events"))
    )


def category_protocol_rollup(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """Counts by (category, protocol), category subtotals and a grand total, which an empty input has too."""
    agg = df.rollup("threat_category", "protocol").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        critical_count(threshold).alias("critical_events"),
        F.avg("severity").alias("mean_severity"),
    )
    level = (
        F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "category").otherwise("total")
    )
    rows = agg.where((F.col("gid") != 0) | F.col("protocol").isNotNull()).select(
        level.alias("level"), "threat_category", "protocol", "events", "critical_events", "mean_severity"
    )
    # A rollup of no rows has no total: add an empty one, which the real total absorbs.
    none = df.sparkSession.range(1).select(
        F.lit("total").alias("level"), *[F.lit(None).cast("string").alias(c) for c in ("threat_category", "protocol")],
        *[F.lit(0).cast("long").alias(c) for c in ("events", "critical_events")],
        F.lit(None).cast("double").alias("mean_severity"),
    )
    return rows.unionByName(none).groupBy("level", "threat_category", "protocol").agg(
        *[F.max(c).alias(c) for c in ("events", "critical_events", "mean_severity")]
    )


def daily_top_threats(df: DataFrame, k: int = 5) -> DataFrame:
    counts = (
        df.where(F.col("event_date").isNotNull() & F.col("threat_name").isNotNull())
        .groupBy("event_date", "threat_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("events").desc(), F.col("threat_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "threat_name", "events")
    )


def critical_tier_counts(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    return (
        filter_critical(df, threshold)
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date", C.critical_tier("severity").alias("tier"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def critical_events(
    df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD, width: int = 100, extra: list[str] | None = None
) -> DataFrame:
    """Every critical alert for the dashboard table; no limit, no order.

    ``extra`` columns follow the key (the streaming feed adds the arrival time).
    """
    return filter_critical(df, threshold).select(
        "ingest_seq",
        *(extra or []),
        C.minute_text("detected_at").alias("detected_at"),
        "src_ip",
        "dst_ip",
        "protocol",
        "threat_name",
        "severity",
        C.truncate_text("details", width).alias("details"),
        C.critical_tier("severity").alias("tier"),
    )


def _gid_rows(agg: DataFrame, gid: int) -> DataFrame:
    return agg.where(F.col("gid") == gid)


def dashboard_kpis(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """One row of headline figures; text fields without a value read 'N/A'.

    One scan computes the totals and the per-source and per-name counts as
    grouping sets; the two modes are then a global min_by over the (much
    smaller) grouped counts, so no task ever holds a frequency map.
    """
    agg = df.groupingSets([[], ["src_ip"], ["threat_name"]], "src_ip", "threat_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        critical_count(threshold).alias("crit"),
        F.min("detected_at").alias("lo"),
        F.max("detected_at").alias("hi"),
    )
    # gid bits (src_ip, threat_name): 3 = grand total, 1 = per source, 2 = per name.
    tie = F.struct(-F.col("n"), F.col("src_ip"), F.col("threat_name"))
    row = agg.where((F.col("gid") != 2) | F.col("threat_name").isNotNull()).agg(
        F.sum(F.when(F.col("gid") == 3, F.col("n"))).alias("total_events"),
        F.sum(F.when(F.col("gid") == 3, F.col("crit"))).alias("critical_events"),
        F.max(F.when(F.col("gid") == 3, F.col("lo"))).alias("lo"),
        F.max(F.when(F.col("gid") == 3, F.col("hi"))).alias("hi"),
        F.min_by(F.when(F.col("gid") == 1, F.col("src_ip")), F.when(F.col("gid") == 1, tie)).alias("top_source"),
        F.min_by(F.when(F.col("gid") == 2, F.col("threat_name")), F.when(F.col("gid") == 2, tie)).alias("top_threat"),
    )
    na = F.lit("N/A")
    return row.select(
        F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce("critical_events", F.lit(0)).cast("bigint").alias("critical_events"),
        F.coalesce(C.minute_text("lo"), na).alias("first_seen"),
        F.coalesce(C.minute_text("hi"), na).alias("last_seen"),
        F.coalesce("top_source", na).alias("top_source"),
        F.coalesce("top_threat", na).alias("top_threat"),
    )


def dashboard_series(df: DataFrame, k: int = 10) -> DataFrame:
    """The four chart series as rows (series, rank, label, value).

    One scan feeds all four series through grouping sets. The counts are
    checkpointed, so the branches below read them and not the alerts.
    """
    keys = ["severity", "src_ip", "protocol", "hour"]
    agg = df.groupingSets([[k_] for k_ in keys], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.avg("severity").alias("mean_severity"),
    ).checkpoint()
    return chart_series(agg, k)


def chart_series(agg: DataFrame, k: int = 10) -> DataFrame:
    """The chart series from counts (n) and mean severities per single key, with their grouping id."""
    # gid bits (severity, src_ip, protocol, hour): 7, 11, 13, 14 for each single key.
    sev = _gid_rows(agg, 7).where(F.col("severity").isNotNull())
    sev_rows = sev.select(
        F.lit("severity").alias("series"),
        F.row_number().over(Window.orderBy("severity")).alias("rank"),
        C.severity_label("severity").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    src_rows = rank_top(_gid_rows(agg, 11), [F.col("n").desc(), F.col("src_ip")], k).select(
        F.lit("top_sources").alias("series"),
        F.col("rank"),
        F.col("src_ip").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    risk = _gid_rows(agg, 13).where(F.col("protocol").isNotNull() & F.col("mean_severity").isNotNull())
    risk_rows = risk.select(
        F.lit("protocol_risk").alias("series"),
        F.row_number().over(Window.orderBy(F.col("mean_severity").desc(), F.col("protocol"))).alias("rank"),
        F.col("protocol").alias("label"),
        F.col("mean_severity").alias("value"),
    )
    hourly = _gid_rows(agg, 14).where(F.col("hour").isNotNull())
    hour_rows = hourly.select(
        F.lit("hourly").alias("series"),
        F.row_number().over(Window.orderBy("hour")).alias("rank"),
        C.hour_label("hour", style="clock").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    return sev_rows.unionByName(src_rows).unionByName(risk_rows).unionByName(hour_rows)


def threat_report(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """The summary report as one table of sections (section, rank, label, value).

    Values are text: counts in decimal, times 'yyyy-MM-dd HH:mm:ss'. One scan
    computes every section through grouping sets, whose counts are checkpointed.
    """
    keys = ["severity", "src_ip", "threat_name"]
    agg = df.groupingSets([[], ["severity"], ["src_ip"], ["threat_name"]], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        critical_count(threshold).alias("crit"),
        F.min("detected_at").alias("lo"),
        F.max("detected_at").alias("hi"),
    ).checkpoint()
    # gid bits (severity, src_ip, threat_name): 7 total, 3 severity, 5 source, 6 name.
    # A global aggregate over the (at most one) total row always yields one
    # row, so an empty input still reports zero counts.
    totals = _gid_rows(agg, 7).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("crit"), F.lit(0)).alias("crit"),
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    scalar_rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("total_events").alias("section"), F.col("n").cast("string").alias("value")),
                F.struct(F.lit("first_seen").alias("section"), C.second_text("lo").alias("value")),
                F.struct(F.lit("last_seen").alias("section"), C.second_text("hi").alias("value")),
                F.struct(F.lit("critical_events").alias("section"), F.col("crit").cast("string").alias("value")),
            )
        )
    ).select("section", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), "value")
    sev_rows = _gid_rows(agg, 3).where(F.col("severity").isNotNull()).select(
        F.lit("severity").alias("section"),
        F.row_number().over(Window.orderBy("severity")).alias("rank"),
        C.severity_label("severity").alias("label"),
        F.col("n").cast("string").alias("value"),
    )
    src_rows = rank_top(_gid_rows(agg, 5), [F.col("n").desc(), F.col("src_ip")], 10).select(
        F.lit("top_source").alias("section"),
        "rank",
        F.col("src_ip").alias("label"),
        F.col("n").cast("string").alias("value"),
    )
    crit = _gid_rows(agg, 6).where(F.col("threat_name").isNotNull() & (F.col("crit") > 0))
    crit_rows = rank_top(crit, [F.col("crit").desc(), F.col("threat_name")], 5).select(
        F.lit("top_critical_threat").alias("section"),
        "rank",
        F.col("threat_name").alias("label"),
        F.col("crit").cast("string").alias("value"),
    )
    return scalar_rows.unionByName(sev_rows).unionByName(src_rows).unionByName(crit_rows)


def reports_per_file(files: DataFrame, df: DataFrame, run_time: str, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """The summary report of every file, as rows (file_name, section, rank, label, value), with the run time.

    ``df`` holds the cleaned alerts of all files, ``files`` each file_name once; a
    file without alerts gets a report too. One scan counts for all files, and
    the lists are cut per file before the shuffle.
    """
    keys = ["severity", "src_ip", "threat_name"]
    agg = df.groupingSets([["file_name"], *[["file_name", k] for k in keys]], "file_name", *keys).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"), critical_count(threshold).alias("crit"),
        F.min("detected_at").alias("lo"), F.max("detected_at").alias("hi"),
    ).checkpoint()

    def listed(gid: int, section: str, order: list, label, value: str, k: int | None = None) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("file_name").orderBy(*order))
        rows = _gid_rows(agg, gid).withColumn("rank", rank)
        rows = rows.where(F.col("rank") <= k) if k else rows
        return rows.select("file_name", F.lit(section).alias("section"), "rank", label.alias("label"), F.col(value).cast("string").alias("value"))

    # gid bits (file_name, severity, src_ip, threat_name): 7 total, 3 severity, 5 source, 6 name.
    count = lambda c: F.coalesce(c, F.lit(0)).cast("string")
    figures = {
        "generated_at": F.lit(run_time), "total_events": count("n"), "first_seen": C.second_text("lo"), "last_seen": C.second_text("hi"),
        "critical_events": count("crit"),
    }
    single = files.select("file_name").join(_gid_rows(agg, 7), "file_name", "left").select(
        "file_name", F.inline(F.array(*[F.struct(F.lit(name).alias("section"), value.alias("value")) for name, value in figures.items()]))
    ).select("file_name", "section", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), "value")
    agg = agg.where("gid <> 3 OR severity IS NOT NULL").where("gid <> 6 OR (threat_name IS NOT NULL AND crit > 0)")
    return (
        single.unionByName(listed(3, "severity", ["severity"], C.severity_label("severity"), "n"))
        .unionByName(listed(5, "top_source", [F.desc("n"), "src_ip"], F.col("src_ip"), "n", 10))
        .unionByName(listed(6, "top_critical_threat", [F.desc("crit"), "threat_name"], F.col("threat_name"), "crit", 5))
    )


# ---------------------------------------------------------------- single figures


def total_events(df: DataFrame) -> DataFrame:
    """One row: the row count."""
    return df.agg(F.count(F.lit(1)).alias("total_events"))


def time_span(df: DataFrame) -> DataFrame:
    """One row: earliest and latest detection time (NULL times ignored)."""
    return df.agg(F.min("detected_at").alias("first_seen"), F.max("detected_at").alias("last_seen"))


def distinct_ips(df: DataFrame) -> DataFrame:
    """One row: distinct cleaned sources and destinations ('未知' counts as one value)."""
    return df.agg(
        F.count_distinct("src_ip").alias("distinct_sources"),
        F.count_distinct("dst_ip").alias("distinct_destinations"),
    )


def critical_total(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """One row: alerts with severity at or below ``threshold`` (a missing level counts)."""
    return df.agg(critical_count(threshold).alias("critical_events"))


def modal_value(df: DataFrame, key: str) -> DataFrame:
    """One row: the most frequent non-null ``key`` value, ties to the smallest.

    Counts per value are a hash aggregation; the pick is a global ``min_by``
    over those counts, so no task holds a frequency map of all values.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.col(key), F.struct(-F.col("n"), F.col(key))).alias(key))


def top_source(df: DataFrame) -> DataFrame:
    return modal_value(df, "src_ip")


def most_common_threat(df: DataFrame) -> DataFrame:
    return modal_value(df, "threat_name")


def threat_statistics(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> dict[str, DataFrame]:
    """The report's results by name. Callers computing several of them should
    persist ``df`` first so the cleaning runs once."""
    return {
        "total_events": total_events(df),
        "time_span": time_span(df),
        "distinct_ips": distinct_ips(df),
        "severity_distribution": severity_distribution(df),
        "top_sources": top_sources(df),
        "protocol_stats": protocol_stats(df),
        "hourly_trend": hourly_trend(df),
        "weekday_trend": weekday_trend(df),
        "critical_events": critical_total(df, threshold),
        "top_critical_threats": top_critical_threats(df, 5, threshold),
    }
