"""The two cleaning profiles.

* The **search profile** keeps text as delivered and only types what a
  search needs: strict timestamps, integer ports (NULL when junk) and
  collapsed white space in details.
* The **report profile** fills defaults, derives severity, category labels,
  time features, indicators of compromise and plain IP addresses.

Both are single narrow projections: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C


def rename_headers(df: DataFrame) -> DataFrame:
    """Keep the eleven export columns by their Chinese headers and rename them."""
    return df.select(*[F.col(f"`{h}`").alias(n) for h, n in S.HEADER_TO_NAME.items()])


def search_profile(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type raw text alerts for the store; other columns in ``keep`` pass through first."""
    keep = keep or []
    return df.select(
        *keep,
        F.col("event_id"),
        C.strict_timestamp("detected_at").alias("detected_at"),
        F.col("src_ip"),
        C.port_or_null("src_port").alias("src_port"),
        F.col("dst_ip"),
        C.port_or_null("dst_port").alias("dst_port"),
        F.col("protocol"),
        F.col("threat_category"),
        F.col("threat_name"),
        F.col("threat_level"),
        C.collapse_whitespace("details").alias("details"),
    )


def report_profile(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean raw text alerts for reports; drops no row.

    Missing ports become 0 and a missing level ``severity_0`` (so severity 0,
    which counts as critical); an unreadable level gives a NULL severity and an
    unreadable time a NULL time and NULL time features.
    """
    keep = keep or []
    level = F.coalesce(F.col("threat_level"), F.lit(S.MISSING_LEVEL))
    details = F.coalesce(F.col("details"), F.lit(S.NO_DETAILS))
    ts = C.lenient_timestamp("detected_at")
    cleaned = df.select(
        *keep,
        F.col("event_id"),
        ts.alias("detected_at"),
        C.extract_ip("src_ip").alias("src_ip"),
        C.port_or_zero("src_port").alias("src_port"),
        C.extract_ip("dst_ip").alias("dst_ip"),
        C.port_or_zero("dst_port").alias("dst_port"),
        F.col("protocol"),
        C.category_label("threat_category").alias("threat_category"),
        F.col("threat_name"),
        level.alias("threat_level"),
        details.alias("details"),
    )
    return cleaned.select(
        "*",
        C.severity_value("threat_level").alias("severity"),
        C.event_date("detected_at").alias("event_date"),
        C.event_hour("detected_at").alias("hour"),
        C.event_weekday("detected_at").alias("weekday"),
        C.extract_ioc("details").alias("ioc"),
    )


def clean_alert_rows(raw: DataFrame) -> DataFrame:
    """Report profile over raw alert rows, keyed by ``ingest_seq``."""
    return report_profile(raw, keep=["ingest_seq"])


# Reference SQL (DuckDB dialect) of the report profile over a view named
# ``alert_rows``; tests compare ``clean_alert_rows`` with it.
_TS = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?$"
)
_PORT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
_IP = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"


def _port_sql(c: str) -> str:
    return f"coalesce(try_cast(nullif(regexp_extract({c}, '{_PORT}', 1), '') AS INTEGER), 0)"


def _ip_sql(c: str) -> str:
    return f"coalesce(nullif(regexp_extract({c}, '{_IP}', 0), ''), '{S.UNKNOWN_IP}')"


def _ts_sql(c: str) -> str:
    g = [f"regexp_extract({c}, '{_TS}', {i})" for i in range(8)]

    def pad(x: str) -> str:
        return f"lpad(CASE WHEN {x} = '' THEN '00' ELSE {x} END, 2, '0')"

    text = (
        f"{g[1]} || '-' || lpad({g[2]}, 2, '0') || '-' || lpad({g[3]}, 2, '0') || ' ' || "
        f"{pad(g[4])} || ':' || {pad(g[5])} || ':' || {pad(g[6])} || '.' || substr({g[7]} || '000000', 1, 6)"
    )
    return f"CASE WHEN regexp_matches({c}, '{_TS}') THEN try_cast({text} AS TIMESTAMP) END"


_CATEGORY_CASE = (
    "CASE threat_category "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in S.CATEGORY_LABELS.items())
    + f" ELSE '{S.OTHER_CATEGORY}' END"
)
_IOC_SQL = "coalesce(" + ", ".join(
    f"nullif(regexp_extract(details, '{p}', 1), '')" for p in S.IOC_PATTERNS
) + ")"

CLEANED_ALERTS_SQL = f"""
SELECT c.*,
  try_cast(nullif(regexp_extract(threat_level, 'severity_([0-9])', 1), '') AS INTEGER) AS severity,
  CAST(detected_at AS DATE) AS event_date,
  CAST(hour(detected_at) AS INTEGER) AS hour,
  dayname(detected_at) AS weekday,
  {_IOC_SQL} AS ioc
FROM (
  SELECT ingest_seq, event_id,
    {_ts_sql("trim(replace(detected_at, '/', '-'))")} AS detected_at,
    {_ip_sql("src_ip")} AS src_ip, {_port_sql("src_port")} AS src_port,
    {_ip_sql("dst_ip")} AS dst_ip, {_port_sql("dst_port")} AS dst_port,
    protocol, {_CATEGORY_CASE} AS threat_category, threat_name,
    coalesce(threat_level, '{S.MISSING_LEVEL}') AS threat_level,
    coalesce(details, '{S.NO_DETAILS}') AS details
  FROM alert_rows
) c
"""
