"""Source behaviour over cleaned alerts: profiles, port scans, first sightings,
repeat offenders, sessions, indicators and unusual hourly volume.

Hot sources are expected (one address can send a large share of all
alerts). Per-source results are therefore hash aggregations with map-side
partial aggregation, and the one order-dependent result, sessions, is first
cut into per-(source, hour) pieces and then stitched, so no task ever holds
one source's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C


def _known_source(df: DataFrame) -> DataFrame:
    return df.where(F.col("src_ip") != S.UNKNOWN_IP)


def source_profiles(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    return _known_source(df).groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("dst_ip") != S.UNKNOWN_IP, F.col("dst_ip"))).alias("distinct_destinations"),
        F.count_distinct(F.when(F.col("dst_port") != 0, F.col("dst_port"))).alias("distinct_ports"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        F.min("severity").alias("worst_severity"),
        F.count_if(F.col("severity") <= threshold).alias("critical_events"),
        F.count_distinct("event_date").alias("active_days"),
    )


def destination_exposure(df: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """Per known destination address and port: alerts, distinct known sources,
    critical alerts, worst severity and first and last sighting, for the
    owners of the targeted services."""
    rows = df.where(F.col("dst_ip") != S.UNKNOWN_IP)
    return rows.groupBy("dst_ip", "dst_port").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("src_ip") != S.UNKNOWN_IP, F.col("src_ip"))).alias("distinct_sources"),
        F.count_if(F.col("severity") <= threshold).alias("critical_events"),
        F.min("severity").alias("worst_severity"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
    )


def port_scan_suspects(df: DataFrame, min_ports: int = 5) -> DataFrame:
    """(source, clock hour) pairs that hit at least ``min_ports`` distinct destination ports."""
    rows = _known_source(df).where(F.col("detected_at").isNotNull() & (F.col("dst_port") != 0))
    return (
        rows.groupBy("src_ip", C.hour_start("detected_at").alias("window_start"))
        .agg(
            F.count_distinct("dst_port").alias("distinct_ports"),
            F.count_distinct(F.when(F.col("dst_ip") != S.UNKNOWN_IP, F.col("dst_ip"))).alias(
                "distinct_destinations"
            ),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("distinct_ports") >= min_ports)
    )


def scanner_campaigns(df: DataFrame, min_ports: int = 5) -> DataFrame:
    """Port-scan hours of one source merged into campaigns of consecutive clock hours.

    A campaign is a maximal run of a source's suspect hours (see
    ``port_scan_suspects``) each starting one hour after the previous one.
    Per campaign: first hour start, end (last hour start plus one hour),
    suspect hours, alerts, and distinct destination ports and known
    destinations over all its alerts. The run detection windows over suspect
    hours, at most one per clock hour per source.
    """
    rows = (
        _known_source(df)
        .where(F.col("detected_at").isNotNull() & (F.col("dst_port") != 0))
        .withColumn("window_start", C.hour_start("detected_at"))
    )
    hours = port_scan_suspects(df, min_ports).select("src_ip", "window_start")
    w = Window.partitionBy("src_ip").orderBy("window_start")
    prev = F.lag("window_start").over(w)
    runs = (
        hours.withColumn(
            "_new",
            (prev.isNull() | (F.col("window_start") != F.timestamp_add("HOUR", F.lit(1), prev))).cast("int"),
        )
        .withColumn("_cid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("campaign_start", F.min("window_start").over(Window.partitionBy("src_ip", "_cid")))
        .select("src_ip", "window_start", "campaign_start")
    )
    return (
        rows.join(runs, ["src_ip", "window_start"])
        .groupBy("src_ip", "campaign_start")
        .agg(
            F.timestamp_add("HOUR", F.lit(1), F.max("window_start")).alias("campaign_end"),
            F.count_distinct("window_start").alias("hours"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("dst_port").alias("distinct_ports"),
            F.count_distinct(F.when(F.col("dst_ip") != S.UNKNOWN_IP, F.col("dst_ip"))).alias("distinct_destinations"),
        )
    )


def new_sources_daily(df: DataFrame) -> DataFrame:
    """Per day: active sources and sources seen for the first time that day."""
    rows = _known_source(df).where(F.col("detected_at").isNotNull())
    active = rows.groupBy("event_date").agg(F.count_distinct("src_ip").alias("active_sources"))
    first = (
        rows.groupBy("src_ip")
        .agg(F.to_date(F.min("detected_at")).alias("event_date"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("new_sources"))
    )
    return active.join(first, "event_date", "left").select(
        "event_date", "active_sources", F.coalesce("new_sources", F.lit(0)).cast("bigint").alias("new_sources")
    )


def repeat_offender_sources(
    df: DataFrame, min_days: int = 5, min_critical: int = 1, threshold: int = S.CRITICAL_THRESHOLD
) -> DataFrame:
    return (
        _known_source(df)
        .groupBy("src_ip")
        .agg(
            F.count_distinct("event_date").alias("active_days"),
            F.count_if(F.col("severity") <= threshold).alias("critical_events"),
            F.count(F.lit(1)).alias("events"),
        )
        .where((F.col("active_days") >= min_days) & (F.col("critical_events") >= min_critical))
    )


def ioc_summary(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("ioc").isNotNull())
        .groupBy("ioc")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(F.when(F.col("src_ip") != S.UNKNOWN_IP, F.col("src_ip"))).alias("distinct_sources"),
            F.min("detected_at").alias("first_seen"),
            F.max("detected_at").alias("last_seen"),
            F.min("severity").alias("worst_severity"),
        )
    )


def daily_ioc_spread(df: DataFrame) -> DataFrame:
    """Per indicator and day with alerts: known sources that report it, those that do so for the first time, and all so far.

    Alerts collapse to one row per (indicator, source, day) first; the running
    total then goes over at most one row per indicator and day.
    """
    rows = _known_source(df).where(F.col("ioc").isNotNull() & F.col("event_date").isNotNull())
    seen = rows.groupBy("ioc", "src_ip", "event_date").agg(F.lit(1).alias("active"), F.lit(0).alias("new"))
    first = rows.groupBy("ioc", "src_ip").agg(F.min("event_date").alias("event_date"), F.lit(0).alias("active"), F.lit(1).alias("new"))
    daily = seen.unionByName(first).groupBy("ioc", "event_date").agg(
        F.sum("active").alias("active_sources"), F.sum("new").alias("new_sources")
    )
    so_far = Window.partitionBy("ioc").orderBy("event_date")
    return daily.withColumn("total_sources", F.sum("new_sources").over(so_far))


def _names_per_group(df: DataFrame, keys: list[str], names: str) -> DataFrame:
    """Distinct names per group, built from exploded rows so no task buffers more
    than the distinct names of a group (bounded by the name vocabulary)."""
    return (
        df.select(*keys, F.explode(names).alias("_name"))
        .groupBy(*keys)
        .agg(F.collect_set("_name").alias(names))
    )


def _with_names(numbers: DataFrame, names: DataFrame, keys: list[str], col: str) -> DataFrame:
    return numbers.join(names, keys, "left").withColumn(
        col, F.coalesce(F.col(col), F.array().cast("array<string>"))
    )


def session_pieces(df: DataFrame, gap_minutes: int = 30, bucket: str = "hour") -> DataFrame:
    """Per-source session pieces that never span a time bucket.

    Rows collapse to distinct (source, time) points, then a window over each
    (source, bucket) marks where a gap exceeds ``gap_minutes``. A hot source is
    thereby split into one task per bucket, and its pieces number at most one
    per gap plus one per bucket.
    Columns: src_ip, session_start, session_end, events, worst_severity, threats.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = _known_source(df).where(F.col("detected_at").isNotNull())
    points = rows.groupBy("src_ip", "detected_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("severity").alias("worst"),
        F.collect_set("threat_name").alias("threats"),
    )
    w = Window.partitionBy("src_ip", "_bucket").orderBy("detected_at")
    marked = (
        points.withColumn("_bucket", C.hour_start("detected_at") if bucket == "hour" else F.to_date("detected_at"))
        .withColumn("_prev", F.lag("detected_at").over(w))
        .withColumn("_new", (F.col("_prev").isNull() | (F.col("detected_at") > F.col("_prev") + gap)).cast("int"))
        .withColumn("_sub", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    keys = ["src_ip", "_bucket", "_sub"]
    numbers = marked.groupBy(*keys).agg(
        F.min("detected_at").alias("session_start"),
        F.max("detected_at").alias("session_end"),
        F.sum("n").cast("bigint").alias("events"),
        F.min("worst").alias("worst_severity"),
    )
    pieces = _with_names(numbers, _names_per_group(marked, keys, "threats"), keys, "threats")
    return pieces.select("src_ip", "session_start", "session_end", "events", "worst_severity", "threats")


def merge_sessions(pieces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge session pieces of each source whose gaps are within ``gap_minutes``.

    A piece is a run whose inner gaps are all within the gap, so pieces belong
    together exactly when one starts no later than the running maximum end of
    the earlier ones plus the gap. Pieces per source are bounded by the time
    span over the gap plus the number of buckets, not by the row count.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    w = Window.partitionBy("src_ip").orderBy("session_start", "session_end")
    prior_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn(
        "_new", (prior_end.isNull() | (F.col("session_start") > prior_end + gap)).cast("int")
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    keys = ["src_ip", "_sid"]
    numbers = marked.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.min("worst_severity").alias("worst_severity"),
    )
    merged = _with_names(numbers, _names_per_group(marked, keys, "threats"), keys, "threats")
    return merged.select("src_ip", "session_start", "session_end", "events", "worst_severity", "threats")


def sessions_report(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "src_ip",
        "session_start",
        "session_end",
        "events",
        F.size("threats").cast("bigint").alias("distinct_threats"),
        "worst_severity",
    )


def source_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per source: a new one starts where the gap to the previous alert
    exceeds ``gap_minutes`` (exactly the gap stays in the session); equal
    times stay together. Pieces are cut per (source, hour) and stitched."""
    return sessions_report(merge_sessions(session_pieces(df, gap_minutes), gap_minutes))


def signature_trend_changes(
    df: DataFrame, window_days: int = 7, min_events: int = 5, ratio: float = 3.0
) -> DataFrame:
    """Days on which a threat name's count jumps far above its trailing mean.

    Per (name, day) with alerts: the trailing mean is the name's total over the
    ``window_days`` calendar days before, divided by ``window_days`` (days
    without alerts count as 0). A day is reported when it has at least
    ``min_events`` alerts and at least ``ratio`` times the trailing mean, and
    a full window of earlier days lies inside the covered period. The window
    runs over per-day counts, so even the busiest name is bounded by the
    number of days, not by its alerts.
    """
    rows = df.where(F.col("event_date").isNotNull() & F.col("threat_name").isNotNull())
    daily = rows.groupBy("threat_name", "event_date").agg(F.count(F.lit(1)).alias("events"))
    first_day = rows.agg(F.min("event_date").alias("d")).first()
    if first_day is None or first_day["d"] is None:
        return daily.select(
            "threat_name", "event_date", "events", F.lit(None).cast("double").alias("trailing_mean")
        ).limit(0)
    day_no = F.datediff("event_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("threat_name").orderBy(day_no).rangeBetween(-window_days, -1)
    trailing = F.coalesce(F.sum("events").over(w), F.lit(0)) / F.lit(float(window_days))
    scored = daily.withColumn("trailing_mean", trailing)
    earliest = F.date_add(F.lit(first_day["d"]), window_days)
    return scored.where(
        (F.col("event_date") >= earliest)
        & (F.col("events") >= min_events)
        & (F.col("events") >= F.lit(ratio) * F.col("trailing_mean"))
    ).select("threat_name", "event_date", "events", "trailing_mean")


def hourly_volume_anomalies(df: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Clock hours whose count is at least ``z_threshold`` population deviations
    above the mean for that hour of day, over every hour of the covered days.

    Empty hours add nothing to the sums behind mean and deviation, so they are
    only counted (one per day), and a single wrong year costs nothing.
    """
    rows = df.where(F.col("detected_at").isNotNull())
    counts = rows.groupBy(C.hour_start("detected_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events")
    )
    span = rows.agg(F.datediff(F.max("event_date"), F.min("event_date")).alias("days")).first()
    days = F.lit((span["days"] or 0) + 1).cast("decimal(12,0)")
    events = F.col("events").cast("decimal(13,0)")
    sums = counts.groupBy(F.hour("window_start").alias("_hour")).agg(
        F.sum(events).alias("_sum"), F.sum(events * events).alias("_squares")
    )
    stats = sums.select(
        "_hour",
        (F.col("_sum") / days).cast("double").alias("mean"),
        (F.sqrt((days * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")) / days.cast("double")).alias("stddev"),
    )
    scored = counts.join(stats, F.hour("window_start") == F.col("_hour")).where(F.col("stddev") > 0)
    z = (F.col("events") - F.col("mean")) / F.col("stddev")
    return scored.select("window_start", "events", "mean", "stddev", z.alias("z")).where(F.col("z") >= z_threshold)
