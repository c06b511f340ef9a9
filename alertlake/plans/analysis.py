"""Quality, behaviour, estimate and model jobs over the alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import behavior as B
from alertlake.operators import graph as G
from alertlake.operators import learning as L
from alertlake.operators import quality as QL
from alertlake.operators import sketches as K
from alertlake.plans.cleaning import report_profile
from alertlake.plans.report import cleaned_alerts
from alertlake.session import ensure_checkpoint_dir, run_dir
from alertlake.sinks.tables import write_partitioned
from alertlake.sources.tables import read_path, raw_alert_rows, table_path


# ------------------------------------------------------------------ quality


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QL.column_quality_profile(raw_alert_rows(spark, tables_dir))


def quarantine_rows(spark: SparkSession, rows_path: str, out_root: str) -> tuple[str, str]:
    """Write failing raw rows with reasons to ``quarantine`` and passing rows cleaned
    to ``cleaned`` (partitioned by event_date); returns both folders."""
    raw = read_path(spark, rows_path, "alert_rows")
    bad_path, good_path = f"{out_root}/quarantine", f"{out_root}/cleaned"
    QL.quarantined(raw).write.mode("overwrite").parquet(bad_path)
    write_partitioned(report_profile(QL.passing(raw), keep=["ingest_seq"]), good_path, ["event_date"])
    return bad_path, good_path


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad, _ = quarantine_rows(spark, table_path(tables_dir, "alert_rows"), run_dir(spark, "quarantine_bad_rows"))
    return spark.read.parquet(bad).select("ingest_seq", "reasons")


def conflicting_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QL.conflicting_event_ids(raw_alert_rows(spark, tables_dir))


def exact_duplicate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QL.exact_duplicate_groups(raw_alert_rows(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_alert_rows(spark, tables_dir)
    return QL.late_arrival_summary(report_profile(raw, keep=["ingest_seq", "received_at"]))


def unparsed_threat_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return QL.unparsed_threat_levels(raw_alert_rows(spark, tables_dir))


# ------------------------------------------------------------------ behaviour


def source_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.source_profiles(cleaned_alerts(spark, tables_dir))


def destination_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.destination_exposure(cleaned_alerts(spark, tables_dir))


def port_scan_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.port_scan_suspects(cleaned_alerts(spark, tables_dir))


def scanner_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.scanner_campaigns(cleaned_alerts(spark, tables_dir))


def new_sources_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.new_sources_daily(cleaned_alerts(spark, tables_dir))


def repeat_offender_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.repeat_offender_sources(cleaned_alerts(spark, tables_dir))


def ioc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.ioc_summary(cleaned_alerts(spark, tables_dir))


def daily_ioc_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_ioc_spread(cleaned_alerts(spark, tables_dir))


def source_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.source_sessions(cleaned_alerts(spark, tables_dir))


def signature_trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.signature_trend_changes(cleaned_alerts(spark, tables_dir))


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.hourly_volume_anomalies(cleaned_alerts(spark, tables_dir))


def ip_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return G.ip_graph_components(cleaned_alerts(spark, tables_dir))


# ------------------------------------------------------------------ estimates


def approx_distinct_sources_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_sources_daily(cleaned_alerts(spark, tables_dir))


def approx_distinct_iocs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_iocs(cleaned_alerts(spark, tables_dir))


def approx_top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_top_sources(cleaned_alerts(spark, tables_dir))


def approx_source_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_source_count_quantiles(cleaned_alerts(spark, tables_dir))


def stratified_alert_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.stratified_sample(cleaned_alerts(spark, tables_dir))


# ------------------------------------------------------------------ models


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return L.category_classifier(raw_alert_rows(spark, tables_dir))


def source_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return L.behaviour_clusters(cleaned_alerts(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view ``alert_rows``; tests compare the
# exact jobs above with them.
def _over_cleaned(body: str) -> str:
    from alertlake.plans.cleaning import CLEANED_ALERTS_SQL

    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH cleaned AS ({CLEANED_ALERTS_SQL}),\n{body[5:]}"
    return f"WITH cleaned AS ({CLEANED_ALERTS_SQL})\n{body}"


def _quality_sql() -> str:
    from alertlake import schema as S
    from alertlake.plans.cleaning import _TS, _PORT, _IP

    def invalid(n: str) -> str:
        if n == "detected_at":
            t = "trim(replace(detected_at, '/', '-'))"
            from alertlake.plans.cleaning import _ts_sql

            return f"({_ts_sql(t)}) IS NULL"
        if n in ("src_port", "dst_port"):
            return f"try_cast(nullif(regexp_extract({n}, '{_PORT}', 1), '') AS INTEGER) IS NULL"
        if n in ("src_ip", "dst_ip"):
            return f"regexp_extract({n}, '{_IP}', 0) = ''"
        if n == "threat_level":
            return "regexp_extract(threat_level, 'severity_([0-9])', 1) = ''"
        if n == "threat_category":
            keys = ", ".join(f"'{k}'" for k in S.CATEGORY_LABELS)
            return f"threat_category NOT IN ({keys})"
        return "false"

    parts = []
    for n in S.RAW_FIELDS:
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {n} IS NOT NULL AND regexp_matches({n}, '^\\s*$')) AS blank_count, "
            f"count(*) FILTER (WHERE {n} IS NOT NULL AND {invalid(n)}) AS invalid_count FROM alert_rows"
        )
    assert _TS
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _quality_sql()

_FIELDS = "event_id, detected_at, src_ip, src_port, dst_ip, dst_port, protocol, threat_category, threat_name, threat_level, details"

CONFLICTING_EVENT_IDS_SQL = f"""
WITH v AS (SELECT DISTINCT {_FIELDS} FROM alert_rows WHERE event_id IS NOT NULL),
nv AS (SELECT event_id, count(*) AS versions FROM v GROUP BY event_id)
SELECT a.event_id, count(*) AS rows, any_value(nv.versions) AS versions, min(ingest_seq) AS first_seq,
  max(ingest_seq) AS last_seq
FROM alert_rows a JOIN nv USING (event_id) GROUP BY a.event_id HAVING any_value(nv.versions) > 1"""

EXACT_DUPLICATE_ALERTS_SQL = f"""
SELECT min(ingest_seq) AS first_seq, count(*) AS copies, max(ingest_seq) AS last_seq, event_id
FROM alert_rows GROUP BY {_FIELDS} HAVING count(*) >= 2"""

UNPARSED_THREAT_LEVELS_SQL = """
SELECT threat_level, count(*) AS rows FROM alert_rows
WHERE threat_level IS NOT NULL AND regexp_extract(threat_level, 'severity_([0-9])', 1) = ''
GROUP BY threat_level"""

LATE_ARRIVAL_SUMMARY_SQL = _over_cleaned("""
SELECT c.event_date, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(a.received_at) - epoch_us(c.detected_at) > 3600000000) AS late_events,
  CAST(floor(max(epoch_us(a.received_at) - epoch_us(c.detected_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM cleaned c JOIN alert_rows a USING (ingest_seq)
WHERE c.detected_at IS NOT NULL GROUP BY c.event_date""")

QUARANTINE_BAD_ROWS_SQL = _over_cleaned("""
SELECT ingest_seq, reasons FROM (
  SELECT c.ingest_seq, list_filter([
      CASE WHEN c.detected_at IS NULL THEN 'bad_time' END,
      CASE WHEN a.threat_level IS NOT NULL AND c.severity IS NULL THEN 'bad_level' END,
      CASE WHEN c.src_ip = '未知' THEN 'bad_source' END], lambda x: x IS NOT NULL) AS reasons
  FROM cleaned c JOIN alert_rows a USING (ingest_seq))
WHERE len(reasons) > 0""")

SOURCE_PROFILES_SQL = _over_cleaned("""
SELECT src_ip, count(*) AS events,
  count(DISTINCT dst_ip) FILTER (WHERE dst_ip <> '未知') AS distinct_destinations,
  count(DISTINCT dst_port) FILTER (WHERE dst_port <> 0) AS distinct_ports,
  min(detected_at) AS first_seen, max(detected_at) AS last_seen, min(severity) AS worst_severity,
  count(*) FILTER (WHERE severity <= 2) AS critical_events, count(DISTINCT event_date) AS active_days
FROM cleaned WHERE src_ip <> '未知' GROUP BY src_ip""")

DESTINATION_EXPOSURE_SQL = _over_cleaned("""
SELECT dst_ip, dst_port, count(*) AS events, count(DISTINCT src_ip) FILTER (WHERE src_ip <> '未知') AS distinct_sources,
  count(*) FILTER (WHERE severity <= 2) AS critical_events, min(severity) AS worst_severity,
  min(detected_at) AS first_seen, max(detected_at) AS last_seen
FROM cleaned WHERE dst_ip <> '未知' GROUP BY dst_ip, dst_port""")

PORT_SCAN_SUSPECTS_SQL = _over_cleaned("""
SELECT src_ip, date_trunc('hour', detected_at) AS window_start, count(DISTINCT dst_port) AS distinct_ports,
  count(DISTINCT dst_ip) FILTER (WHERE dst_ip <> '未知') AS distinct_destinations, count(*) AS events
FROM cleaned WHERE detected_at IS NOT NULL AND src_ip <> '未知' AND dst_port <> 0
GROUP BY 1, 2 HAVING count(DISTINCT dst_port) >= 5""")

SCANNER_CAMPAIGNS_SQL = _over_cleaned("""
WITH r AS (SELECT *, date_trunc('hour', detected_at) AS ws FROM cleaned
           WHERE detected_at IS NOT NULL AND src_ip <> '未知' AND dst_port <> 0),
h AS (SELECT src_ip, ws FROM r GROUP BY src_ip, ws HAVING count(DISTINCT dst_port) >= 5),
m AS (SELECT *, CASE WHEN lag(ws) OVER w IS NULL OR ws <> lag(ws) OVER w + INTERVAL 1 HOUR THEN 1 ELSE 0 END AS nw
      FROM h WINDOW w AS (PARTITION BY src_ip ORDER BY ws)),
c AS (SELECT *, sum(nw) OVER (PARTITION BY src_ip ORDER BY ws ROWS UNBOUNDED PRECEDING) AS cid FROM m),
s AS (SELECT *, min(ws) OVER (PARTITION BY src_ip, cid) AS campaign_start FROM c)
SELECT r.src_ip, s.campaign_start, max(r.ws) + INTERVAL 1 HOUR AS campaign_end, count(DISTINCT r.ws) AS hours,
  count(*) AS events, count(DISTINCT r.dst_port) AS distinct_ports,
  count(DISTINCT r.dst_ip) FILTER (WHERE r.dst_ip <> '未知') AS distinct_destinations
FROM r JOIN s ON r.src_ip = s.src_ip AND r.ws = s.ws
GROUP BY r.src_ip, s.campaign_start""")

NEW_SOURCES_DAILY_SQL = _over_cleaned("""
WITH r AS (SELECT * FROM cleaned WHERE detected_at IS NOT NULL AND src_ip <> '未知'),
f AS (SELECT src_ip, CAST(min(detected_at) AS DATE) AS d FROM r GROUP BY src_ip)
SELECT event_date, count(DISTINCT src_ip) AS active_sources,
  (SELECT count(*) FROM f WHERE f.d = r.event_date) AS new_sources
FROM r GROUP BY event_date""")

REPEAT_OFFENDER_SOURCES_SQL = _over_cleaned("""
SELECT src_ip, count(DISTINCT event_date) AS active_days, count(*) FILTER (WHERE severity <= 2) AS critical_events,
  count(*) AS events
FROM cleaned WHERE src_ip <> '未知' GROUP BY src_ip
HAVING count(DISTINCT event_date) >= 5 AND count(*) FILTER (WHERE severity <= 2) >= 1""")

IOC_SUMMARY_SQL = _over_cleaned("""
SELECT ioc, count(*) AS events, count(DISTINCT src_ip) FILTER (WHERE src_ip <> '未知') AS distinct_sources,
  min(detected_at) AS first_seen, max(detected_at) AS last_seen, min(severity) AS worst_severity
FROM cleaned WHERE ioc IS NOT NULL GROUP BY ioc""")

DAILY_IOC_SPREAD_SQL = _over_cleaned("""
SELECT d.ioc, d.event_date, count(DISTINCT r.src_ip) FILTER (WHERE r.event_date = d.event_date) AS active_sources,
  count(DISTINCT r.src_ip) - count(DISTINCT r.src_ip) FILTER (WHERE r.event_date < d.event_date) AS new_sources,
  count(DISTINCT r.src_ip) AS total_sources
FROM (SELECT DISTINCT ioc, event_date FROM cleaned
      WHERE ioc IS NOT NULL AND event_date IS NOT NULL AND src_ip <> '未知') d
JOIN cleaned r ON r.ioc = d.ioc AND r.event_date <= d.event_date AND r.src_ip <> '未知'
GROUP BY d.ioc, d.event_date""")

SOURCE_SESSIONS_SQL = _over_cleaned("""
WITH r AS (SELECT src_ip, detected_at, threat_name, severity FROM cleaned
           WHERE detected_at IS NOT NULL AND src_ip <> '未知'),
m AS (SELECT *, CASE WHEN lag(detected_at) OVER w IS NULL
                       OR detected_at > lag(detected_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY src_ip ORDER BY detected_at)),
s AS (SELECT *, sum(st) OVER (PARTITION BY src_ip ORDER BY detected_at ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT src_ip, min(detected_at) AS session_start, max(detected_at) AS session_end, count(*) AS events,
  count(DISTINCT threat_name) AS distinct_threats, min(severity) AS worst_severity
FROM s GROUP BY src_ip, sid""")

SIGNATURE_TREND_CHANGES_SQL = _over_cleaned("""
WITH d AS (SELECT threat_name, event_date, count(*) AS events FROM cleaned
           WHERE event_date IS NOT NULL AND threat_name IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(events) OVER (PARTITION BY threat_name
          ORDER BY date_diff('day', DATE '1970-01-01', event_date)
          RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS trailing_mean FROM d)
SELECT threat_name, event_date, events, trailing_mean FROM s
WHERE event_date >= (SELECT min(event_date) FROM d) + 7 AND events >= 5 AND events >= 3 * trailing_mean""")

HOURLY_VOLUME_ANOMALIES_SQL = _over_cleaned("""
WITH r AS (SELECT detected_at, event_date FROM cleaned WHERE detected_at IS NOT NULL),
c AS (SELECT date_trunc('hour', detected_at) AS ws, count(*) AS events FROM r GROUP BY 1),
g AS (SELECT unnest(generate_series(CAST(min(event_date) AS TIMESTAMP),
        CAST(max(event_date) AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS ws FROM r),
f AS (SELECT g.ws, coalesce(c.events, 0) AS events FROM g LEFT JOIN c USING (ws)),
s AS (SELECT ws, events, avg(events) OVER (PARTITION BY hour(ws)) AS mean,
        stddev_pop(events) OVER (PARTITION BY hour(ws)) AS sd FROM f)
SELECT ws AS window_start, events, mean, sd AS stddev, (events - mean) / sd AS z
FROM s WHERE sd > 0 AND (events - mean) / sd >= 3""")
