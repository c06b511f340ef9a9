"""Report jobs over raw alert rows.

Each job takes a Spark session and the folder holding the alert tables,
cleans ``alert_rows`` by the report profile and computes one result. The
cleaning is a narrow projection fused into the same stage as the scan and
the partial aggregation, so every job reads the raw rows once and shuffles
only per-key partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import report as R
from alertlake.plans.cleaning import clean_alert_rows as _clean
from alertlake.plans.cleaning import report_profile
from alertlake.session import run_dir
from alertlake.sinks.reports import read_report_csv, write_report_csv
from alertlake.sources.tables import raw_alert_rows, read_path, table_path


def cleaned_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-profile rows of every raw alert (repeats kept)."""
    return _clean(raw_alert_rows(spark, tables_dir))


def report_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_scalars(cleaned_alerts(spark, tables_dir))


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.severity_distribution(cleaned_alerts(spark, tables_dir))


def severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.severity_share(cleaned_alerts(spark, tables_dir))


def protocol_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.protocol_stats(cleaned_alerts(spark, tables_dir))


def protocol_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.protocol_risk(cleaned_alerts(spark, tables_dir))


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_trend(cleaned_alerts(spark, tables_dir))


def weekday_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekday_trend(cleaned_alerts(spark, tables_dir))


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_sources(cleaned_alerts(spark, tables_dir))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_destinations(cleaned_alerts(spark, tables_dir))


def top_critical_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_critical_threats(cleaned_alerts(spark, tables_dir))


def top_talker_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_talker_pairs(cleaned_alerts(spark, tables_dir))


def daily_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_severity_counts(cleaned_alerts(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekday_hour_heatmap(cleaned_alerts(spark, tables_dir))


def category_protocol_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_protocol_rollup(cleaned_alerts(spark, tables_dir))


def daily_top_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_top_threats(cleaned_alerts(spark, tables_dir))


def critical_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.critical_tier_counts(cleaned_alerts(spark, tables_dir))


def critical_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.critical_events(cleaned_alerts(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_kpis(cleaned_alerts(spark, tables_dir))


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dashboard_series(cleaned_alerts(spark, tables_dir))


def write_threat_report(spark: SparkSession, rows_path: str, out_path: str) -> str:
    """Compute the summary report from raw alert rows and write it as CSV.

    When it ran and what it read go to a table beside it, ``out_path`` with ``-run`` added.
    """
    run = spark.range(1).select(F.current_timestamp().alias("generated_at"), F.lit(rows_path).alias("source"))
    run.write.mode("overwrite").parquet(f"{out_path}-run")
    cleaned = report_profile(read_path(spark, rows_path, "alert_rows"), keep=["ingest_seq"])
    return write_report_csv(R.threat_report(cleaned), out_path)


def threat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary report, written as CSV under the shared folder and read back."""
    out = write_threat_report(spark, table_path(tables_dir, "alert_rows"), run_dir(spark, "threat_report"))
    return read_report_csv(spark, out)


# Reference SQL (DuckDB dialect) for each report, over a view ``alert_rows``.
# Each one restates the result from its definition; tests compare the Spark
# jobs with them.
def _over_cleaned(body: str) -> str:
    from alertlake.plans.cleaning import CLEANED_ALERTS_SQL

    return f"WITH cleaned AS ({CLEANED_ALERTS_SQL})\n{body}"


REPORT_SCALARS_SQL = _over_cleaned("""
SELECT count(*) AS total_events, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
  count(DISTINCT src_ip) AS distinct_sources, count(DISTINCT dst_ip) AS distinct_destinations,
  count(*) FILTER (WHERE severity <= 2) AS critical_events
FROM cleaned""")

SEVERITY_DISTRIBUTION_SQL = _over_cleaned("""
SELECT severity, '等级 ' || CAST(severity AS VARCHAR) AS label, count(*) AS events
FROM cleaned WHERE severity IS NOT NULL GROUP BY severity""")

SEVERITY_SHARE_SQL = _over_cleaned("""
SELECT severity, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM cleaned WHERE severity IS NOT NULL GROUP BY severity""")

PROTOCOL_STATS_SQL = _over_cleaned("""
SELECT protocol, count(event_id) AS events, avg(severity) AS mean_severity,
  min(severity) AS worst_severity,
  row_number() OVER (ORDER BY min(severity) ASC NULLS LAST, protocol) AS rank
FROM cleaned WHERE protocol IS NOT NULL GROUP BY protocol""")

PROTOCOL_RISK_SQL = _over_cleaned("""
SELECT protocol, avg(severity) AS mean_severity,
  row_number() OVER (ORDER BY avg(severity) DESC, protocol) AS rank
FROM cleaned WHERE protocol IS NOT NULL AND severity IS NOT NULL GROUP BY protocol""")

HOURLY_TREND_SQL = _over_cleaned("""
SELECT hour, printf('%02d:00-%02d:59', hour, hour) AS label, count(*) AS events
FROM cleaned WHERE detected_at IS NOT NULL GROUP BY hour""")

WEEKDAY_TREND_SQL = _over_cleaned("""
SELECT CAST(isodow(detected_at) AS INTEGER) AS weekday_no,
  ['星期一','星期二','星期三','星期四','星期五','星期六','星期日'][isodow(detected_at)] AS label,
  count(*) AS events
FROM cleaned WHERE detected_at IS NOT NULL GROUP BY 1, 2""")

TOP_SOURCES_SQL = _over_cleaned("""
SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip) AS rank, src_ip, count(*) AS events
FROM cleaned GROUP BY src_ip ORDER BY rank LIMIT 10""")

TOP_DESTINATIONS_SQL = _over_cleaned("""
SELECT row_number() OVER (ORDER BY count(*) DESC, dst_ip) AS rank, dst_ip, count(*) AS events,
  count(*) FILTER (WHERE severity <= 2) AS critical_events
FROM cleaned GROUP BY dst_ip ORDER BY rank LIMIT 10""")

TOP_CRITICAL_THREATS_SQL = _over_cleaned("""
SELECT row_number() OVER (ORDER BY count(*) DESC, threat_name) AS rank, threat_name, count(*) AS events
FROM cleaned WHERE severity <= 2 AND threat_name IS NOT NULL
GROUP BY threat_name ORDER BY rank LIMIT 5""")

TOP_TALKER_PAIRS_SQL = _over_cleaned("""
SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip, dst_ip) AS rank, src_ip, dst_ip,
  count(*) AS events, count(DISTINCT threat_name) AS distinct_threats
FROM cleaned WHERE src_ip <> '未知' AND dst_ip <> '未知'
GROUP BY src_ip, dst_ip ORDER BY rank LIMIT 20""")

DAILY_SEVERITY_COUNTS_SQL = _over_cleaned("""
SELECT event_date, severity, count(*) AS events, severity <= 2 AS critical
FROM cleaned WHERE event_date IS NOT NULL AND severity IS NOT NULL GROUP BY event_date, severity""")

WEEKDAY_HOUR_HEATMAP_SQL = _over_cleaned("""
SELECT CAST(isodow(detected_at) AS INTEGER) AS weekday_no, hour, count(*) AS events,
  count(*) FILTER (WHERE severity <= 2) AS critical_events
FROM cleaned WHERE detected_at IS NOT NULL GROUP BY 1, 2""")

CATEGORY_PROTOCOL_ROLLUP_SQL = _over_cleaned("""
SELECT 'detail' AS level, threat_category, protocol, count(*) AS events,
  count(*) FILTER (WHERE severity <= 2) AS critical_events, avg(severity) AS mean_severity
FROM cleaned WHERE protocol IS NOT NULL GROUP BY threat_category, protocol
UNION ALL
SELECT 'category', threat_category, NULL, count(*), count(*) FILTER (WHERE severity <= 2), avg(severity)
FROM cleaned GROUP BY threat_category
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(*) FILTER (WHERE severity <= 2), avg(severity)
FROM cleaned""")

DAILY_TOP_THREATS_SQL = _over_cleaned("""
SELECT event_date, rank, threat_name, events FROM (
  SELECT event_date, threat_name, count(*) AS events,
    row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, threat_name) AS rank
  FROM cleaned WHERE event_date IS NOT NULL AND threat_name IS NOT NULL
  GROUP BY event_date, threat_name) WHERE rank <= 5""")

CRITICAL_TIER_COUNTS_SQL = _over_cleaned("""
SELECT event_date, CASE WHEN severity = 1 THEN 'high' ELSE 'critical' END AS tier, count(*) AS events
FROM cleaned WHERE severity <= 2 AND event_date IS NOT NULL GROUP BY 1, 2""")

CRITICAL_EVENTS_SQL = _over_cleaned("""
SELECT ingest_seq, strftime(detected_at, '%Y-%m-%d %H:%M') AS detected_at, src_ip, dst_ip, protocol,
  threat_name, severity,
  CASE WHEN length(details) > 100 THEN substr(details, 1, 100) || '...' ELSE details END AS details,
  CASE WHEN severity = 1 THEN 'high' ELSE 'critical' END AS tier
FROM cleaned WHERE severity <= 2""")

DASHBOARD_KPIS_SQL = _over_cleaned("""
SELECT count(*) AS total_events, count(*) FILTER (WHERE severity <= 2) AS critical_events,
  coalesce(strftime(min(detected_at), '%Y-%m-%d %H:%M'), 'N/A') AS first_seen,
  coalesce(strftime(max(detected_at), '%Y-%m-%d %H:%M'), 'N/A') AS last_seen,
  coalesce((SELECT src_ip FROM cleaned GROUP BY src_ip ORDER BY count(*) DESC, src_ip LIMIT 1), 'N/A')
    AS top_source,
  coalesce((SELECT threat_name FROM cleaned WHERE threat_name IS NOT NULL GROUP BY threat_name
    ORDER BY count(*) DESC, threat_name LIMIT 1), 'N/A') AS top_threat
FROM cleaned""")

DASHBOARD_SERIES_SQL = _over_cleaned("""
SELECT 'severity' AS series, row_number() OVER (ORDER BY severity) AS rank,
  '等级 ' || CAST(severity AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value
FROM cleaned WHERE severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT * FROM (SELECT 'top_sources', row_number() OVER (ORDER BY count(*) DESC, src_ip), src_ip,
  CAST(count(*) AS DOUBLE) FROM cleaned GROUP BY src_ip ORDER BY 2 LIMIT 10)
UNION ALL
SELECT 'protocol_risk', row_number() OVER (ORDER BY avg(severity) DESC, protocol), protocol, avg(severity)
FROM cleaned WHERE protocol IS NOT NULL AND severity IS NOT NULL GROUP BY protocol
UNION ALL
SELECT 'hourly', row_number() OVER (ORDER BY hour), printf('%02d:00', hour), CAST(count(*) AS DOUBLE)
FROM cleaned WHERE hour IS NOT NULL GROUP BY hour""")

THREAT_REPORT_SQL = _over_cleaned("""
SELECT 'total_events' AS section, 1 AS rank, NULL AS label, CAST(count(*) AS VARCHAR) AS value FROM cleaned
UNION ALL SELECT 'first_seen', 1, NULL, strftime(min(detected_at), '%Y-%m-%d %H:%M:%S') FROM cleaned
UNION ALL SELECT 'last_seen', 1, NULL, strftime(max(detected_at), '%Y-%m-%d %H:%M:%S') FROM cleaned
UNION ALL SELECT 'critical_events', 1, NULL, CAST(count(*) FILTER (WHERE severity <= 2) AS VARCHAR) FROM cleaned
UNION ALL SELECT 'severity', row_number() OVER (ORDER BY severity), '等级 ' || CAST(severity AS VARCHAR),
  CAST(count(*) AS VARCHAR) FROM cleaned WHERE severity IS NOT NULL GROUP BY severity
UNION ALL SELECT * FROM (SELECT 'top_source', row_number() OVER (ORDER BY count(*) DESC, src_ip), src_ip,
  CAST(count(*) AS VARCHAR) FROM cleaned GROUP BY src_ip ORDER BY 2 LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'top_critical_threat', row_number() OVER (ORDER BY count(*) DESC, threat_name),
  threat_name, CAST(count(*) AS VARCHAR) FROM cleaned WHERE severity <= 2 AND threat_name IS NOT NULL
  GROUP BY threat_name ORDER BY 2 LIMIT 5)""")
