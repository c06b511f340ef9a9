"""Investigation jobs: search the details, find likely break-ins and timers, and look up earlier versions of an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake import schema as S
from alertlake.operators import fulltext, patterns, templates
from alertlake.operators import store as ST
from alertlake.operators.search import name_suggestions
from alertlake.plans.cleaning import CLEANED_ALERTS_SQL, _IOC_SQL, _ip_sql
from alertlake.plans.report import cleaned_alerts
from alertlake.plans.store import SEARCH_PROFILE_ROWS_SQL, normalized_rows, read_store
from alertlake.session import run_dir
from alertlake.sources.tables import raw_alert_rows, read_path, read_table, table_path

DETAILS_TEXT = "blocked by policy 42"


def search_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the details of the store, then answer one search from the index."""
    store = read_store(spark, table_path(tables_dir, "alert_store"))
    index = fulltext.write_index(store, run_dir(spark, "details-index"))
    return fulltext.search(spark, index, DETAILS_TEXT).join(store.select("doc_id", "details"), "doc_id").select("doc_id", "details", "score")


def exploit_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malware alerts on hosts that drew an exploit within the day before."""
    return patterns.exploit_followups(cleaned_alerts(spark, tables_dir))


def beacon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly spaced the alerts of each source and destination are."""
    return patterns.beacon_candidates(cleaned_alerts(spark, tables_dir))


def threat_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which threats follow which on the same target within an hour."""
    return patterns.threat_sequences(cleaned_alerts(spark, tables_dir))


def ioc_retro_hunt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored alerts that involved an indicator before it became known."""
    return patterns.earlier_involvement(cleaned_alerts(spark, tables_dir), read_store(spark, table_path(tables_dir, "alert_store")))


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that an analyst may have meant, for every name search without a hit."""
    return name_suggestions(read_table(spark, tables_dir, "search_requests"), read_store(spark, table_path(tables_dir, "alert_store")))


def details_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of message that sensors send."""
    return templates.details_templates(raw_alert_rows(spark, tables_dir))


def write_revision_history(spark: SparkSession, rows_path: str, store_path: str, out_path: str) -> str:
    """Write every version of each alert of a store and the raw rows that arrived since."""
    incoming = ST.to_store_rows(normalized_rows(read_path(spark, rows_path, "alert_rows")))
    ST.revision_history(read_store(spark, store_path).unionByName(incoming)).write.parquet(out_path)
    return out_path


def alert_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "alert_revision_history")
    return spark.read.parquet(
        write_revision_history(spark, table_path(tables_dir, "alert_rows"), table_path(tables_dir, "alert_store"), out)
    )


# Reference SQL (DuckDB dialect) over views named like the tables; tests compare the jobs above with them.
_TOKENS = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
_FIELDS = ", ".join(S.RAW_FIELDS)

SEARCH_DETAILS_SQL = f"""
WITH t AS (SELECT doc_id, details, regexp_extract_all(lower(details), '{_TOKENS}') AS words FROM alert_store),
s AS (SELECT count(*) AS n, avg(len(words)) AS a FROM t WHERE len(words) > 0),
q AS (SELECT unnest(list_distinct(regexp_extract_all(lower('{DETAILS_TEXT}'), '{_TOKENS}'))) AS word),
h AS (SELECT doc_id, details, word, len(words) AS l, len(list_filter(words, lambda x: x = word)) AS f
      FROM t, q WHERE list_contains(words, word)),
d AS (SELECT word, count(*) AS held FROM h GROUP BY word)
SELECT doc_id, details, sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
FROM h JOIN d USING (word), s GROUP BY doc_id, details"""

EXPLOIT_FOLLOWUPS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_ALERTS_SQL}) WHERE detected_at IS NOT NULL AND dst_ip <> '{S.UNKNOWN_IP}')
SELECT m.ingest_seq, m.dst_ip, m.src_ip, m.detected_at, count(*) AS exploits, max(e.detected_at) AS last_exploit_at,
  bool_or(e.src_ip = m.src_ip AND m.src_ip <> '{S.UNKNOWN_IP}') AS same_source
FROM c m JOIN c e ON e.dst_ip = m.dst_ip AND e.detected_at BETWEEN m.detected_at - INTERVAL 24 HOUR AND m.detected_at
WHERE m.threat_category = '{S.CATEGORY_LABELS["malware"]}' AND e.threat_category = '{S.CATEGORY_LABELS["exploit"]}'
GROUP BY ALL"""

BEACON_CANDIDATES_SQL = f"""
WITH t AS (SELECT DISTINCT src_ip, dst_ip, detected_at FROM ({CLEANED_ALERTS_SQL})
           WHERE detected_at IS NOT NULL AND src_ip <> '{S.UNKNOWN_IP}' AND dst_ip <> '{S.UNKNOWN_IP}'),
i AS (SELECT *, (epoch_us(detected_at) - epoch_us(lag(detected_at) OVER (PARTITION BY src_ip, dst_ip ORDER BY detected_at))) / 1e6 AS gap FROM t)
SELECT src_ip, dst_ip, count(*) AS contacts, min(detected_at) AS first_seen, max(detected_at) AS last_seen,
  avg(gap) AS mean_interval, stddev_pop(gap) / avg(gap) AS variation
FROM i GROUP BY src_ip, dst_ip HAVING count(*) >= 10"""

ALERT_REVISION_HISTORY_SQL = f"""
WITH a AS (SELECT doc_id, {_FIELDS}, load_id, load_seq FROM alert_store
           UNION ALL SELECT doc_id, {_FIELDS}, load_id, load_seq FROM ({SEARCH_PROFILE_ROWS_SQL})),
s AS (SELECT *, row({_FIELDS}) AS f FROM a),
n AS (SELECT *, row_number() OVER w = 1 OR lag(f) OVER w IS DISTINCT FROM f AS new FROM s WINDOW w AS (PARTITION BY doc_id ORDER BY load_id, load_seq)),
v AS (SELECT *, CAST(count(*) FILTER (WHERE new) OVER (PARTITION BY doc_id ORDER BY load_id, load_seq) AS INTEGER) AS version FROM n),
c AS (SELECT *, count(*) OVER (PARTITION BY doc_id, version) AS arrivals FROM v)
SELECT doc_id, version, {_FIELDS}, arrivals, load_id AS from_load, load_seq AS from_seq,
  lead(load_id) OVER (PARTITION BY doc_id ORDER BY version) AS to_load, lead(load_seq) OVER (PARTITION BY doc_id ORDER BY version) AS to_seq
FROM c WHERE new"""

THREAT_SEQUENCES_SQL = f"""
WITH o AS (SELECT DISTINCT dst_ip, threat_name, detected_at FROM ({CLEANED_ALERTS_SQL})
           WHERE detected_at IS NOT NULL AND threat_name IS NOT NULL AND dst_ip <> '{S.UNKNOWN_IP}'),
p AS (SELECT a.dst_ip, a.threat_name AS a, a.detected_at AS at, b.threat_name AS b, bool_or(b.detected_at > a.detected_at) AS after,
        bool_or(b.detected_at < a.detected_at) AS before
      FROM o a JOIN o b ON a.dst_ip = b.dst_ip AND a.threat_name <> b.threat_name AND a.detected_at <> b.detected_at
        AND b.detected_at BETWEEN a.detected_at - INTERVAL 1 HOUR AND a.detected_at + INTERVAL 1 HOUR GROUP BY ALL)
SELECT a AS first_threat, b AS next_threat, (SELECT count(*) FROM o WHERE threat_name = a) AS occurrences, count(*) FILTER (WHERE after) AS followed,
  count(*) FILTER (WHERE before) AS preceded, count(DISTINCT dst_ip) FILTER (WHERE after) AS targets
FROM p GROUP BY a, b HAVING bool_or(after)"""

IOC_RETRO_HUNT_SQL = f"""
WITH k AS (SELECT ioc, min(detected_at) AS known_from FROM ({CLEANED_ALERTS_SQL})
           WHERE severity <= 2 AND ioc IS NOT NULL AND detected_at IS NOT NULL GROUP BY ioc),
s AS (SELECT doc_id, detected_at, nullif({_ip_sql("src_ip")}, '{S.UNKNOWN_IP}') AS src_ip, nullif({_ip_sql("dst_ip")}, '{S.UNKNOWN_IP}') AS dst_ip,
        {_IOC_SQL} AS details FROM alert_store)
SELECT ioc, doc_id, detected_at, known_from,
  list_filter([CASE WHEN src_ip = ioc THEN 'src_ip' END, CASE WHEN dst_ip = ioc THEN 'dst_ip' END, CASE WHEN details = ioc THEN 'details' END],
    lambda x: x IS NOT NULL) AS found_in
FROM k JOIN s ON (src_ip = ioc OR dst_ip = ioc OR details = ioc) AND detected_at < known_from"""

SEARCH_SUGGESTIONS_SQL = f"""
WITH n AS (SELECT threat_name AS suggestion, count(*) AS alerts, list_distinct(regexp_extract_all(lower(threat_name), '{_TOKENS}')) AS w
           FROM alert_store WHERE threat_name IS NOT NULL GROUP BY threat_name),
q AS (SELECT request_id, threat_name AS searched, list_distinct(regexp_extract_all(lower(threat_name), '{_TOKENS}')) AS v FROM search_requests
      WHERE threat_name <> '' AND threat_name NOT IN (SELECT suggestion FROM n)),
c AS (SELECT request_id, searched, suggestion, alerts, len(list_intersect(v, w)) AS shared FROM q LEFT JOIN n ON len(list_intersect(v, w)) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY shared DESC, alerts DESC, suggestion) AS rank FROM c)
SELECT request_id, CAST(rank AS INTEGER) AS rank, searched, suggestion, CAST(coalesce(shared, 0) AS INTEGER) AS shared_words, coalesce(alerts, 0) AS alerts
FROM r WHERE rank <= 3"""

DETAILS_TEMPLATES_SQL = """
WITH t AS (SELECT ingest_seq, details, list_filter(string_split_regex(details, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS words
           FROM alert_rows WHERE details IS NOT NULL),
w AS (SELECT ingest_seq, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM t),
c AS (SELECT place, word FROM w GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM t)),
s AS (SELECT ingest_seq, string_agg(CASE WHEN c.word IS NULL THEN '<*>' ELSE w.word END, ' ' ORDER BY w.place) AS template
      FROM w LEFT JOIN c ON w.place = c.place AND w.word = c.word GROUP BY ingest_seq)
SELECT coalesce(template, '') AS template, count(*) AS alerts, count(DISTINCT details) AS distinct_details, min(ingest_seq) AS first_seq,
  max(ingest_seq) AS last_seq, arg_min(details, ingest_seq) AS example
FROM t LEFT JOIN s USING (ingest_seq) GROUP BY ALL"""
