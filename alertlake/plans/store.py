"""Store jobs: load raw alerts into the keyed store, classify changes,
answer searches and export documents.

Every load writes a new snapshot folder (see ``alertlake.sinks.snapshots``)
partitioned by ``event_date``; searches read one snapshot and let the date
partitions prune time ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.operators import search as Q
from alertlake.operators import store as ST
from alertlake.plans.cleaning import search_profile
from alertlake.session import run_dir
from alertlake.sinks import bulk, documents
from alertlake.sinks.snapshots import beside, write_snapshot
from alertlake.sources.tables import read_path, read_table, table_path

# Parameters of the registered searches.
SEARCH_NAME = "Nightjar beacon check-in v3"
SEARCH_IP = "203.0.113.66"
SEARCH_START = dt.datetime(2025, 4, 1, 0, 0, 0)
SEARCH_END = dt.datetime(2025, 4, 3, 0, 0, 0)
SEARCH_NOW = dt.datetime(2025, 5, 15, 12, 0, 0)
SEARCH_TEXT = "NIGHTJAR Beacon"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A store table or snapshot folder, columns in store order."""
    return spark.read.schema(S.STORE_SCHEMA).parquet(path).select(*S.STORE_COLUMNS)


def normalized_rows(raw: DataFrame) -> DataFrame:
    """Raw alert rows in the search profile, keyed, with their arrival order."""
    rows = search_profile(raw, keep=["ingest_seq", "load_id"])
    return ST.assign_doc_ids(rows).withColumn("load_seq", F.col("ingest_seq"))


def ingest_rows_into_store(spark: SparkSession, rows_path: str, store_path: str, out_root: str) -> str:
    """Load raw alert rows into the store; returns the new snapshot folder.

    Raw rows are read as text with an explicit schema, normalised by the
    search profile, keyed, and merged so the latest (load_id, load_seq) wins.
    """
    raw = read_path(spark, rows_path, "alert_rows")
    incoming = ST.to_store_rows(normalized_rows(raw))
    merged = ST.merge_latest(read_store(spark, store_path), incoming)
    return write_snapshot(merged, out_root, partition_by=["event_date"])


def ingest_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_alert_rows")
    path = ingest_rows_into_store(
        spark, table_path(tables_dir, "alert_rows"), table_path(tables_dir, "alert_store"), out
    )
    return read_store(spark, path)


def store_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full load of the raw rows changes in the store: per doc_id,
    inserted, replaced or unchanged (removed never happens in a load)."""
    out = run_dir(spark, "store_snapshot_diff")
    path = ingest_rows_into_store(
        spark, table_path(tables_dir, "alert_rows"), table_path(tables_dir, "alert_store"), out
    )
    return ST.snapshot_diff(_store(spark, tables_dir), read_store(spark, path))


def assign_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "alert_rows").select("ingest_seq", "event_id")
    return ST.assign_doc_ids(raw).select("ingest_seq", "doc_id")


def load_changes(spark: SparkSession, rows_path: str, store_path: str, out_root: str) -> tuple[str, str]:
    """Write the new snapshot and, beside it, the change list of the load.

    Returns (snapshot folder, change list folder).
    """
    raw = read_path(spark, rows_path, "alert_rows")
    store = read_store(spark, store_path)
    rows = normalized_rows(raw)
    changes = ST.classify_changes(store, rows)
    merged = ST.merge_latest(store, ST.to_store_rows(rows))
    snapshot = write_snapshot(merged, out_root, ["event_date"], along={"changes": changes})
    return snapshot, beside(snapshot, "changes")


def store_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "store_load_changes")
    _, changes = load_changes(
        spark, table_path(tables_dir, "alert_rows"), table_path(tables_dir, "alert_store"), out
    )
    return spark.read.parquet(changes).select("ingest_seq", "doc_id", "change")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store(spark, table_path(tables_dir, "alert_store"))


def search_threat_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.by_threat_name(_store(spark, tables_dir), SEARCH_NAME)


def search_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.by_ip(_store(spark, tables_dir), SEARCH_IP)


def search_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.by_time_range(_store(spark, tables_dir), SEARCH_START, SEARCH_END)


def search_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.search_all(_store(spark, tables_dir), SEARCH_NOW)


def search_threat_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.token_search(_store(spark, tables_dir), SEARCH_TEXT)


def threat_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.token_index(_store(spark, tables_dir))


def ip_daily_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ip_daily_index(_store(spark, tables_dir))


def search_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.request_results(read_table(spark, tables_dir, "search_requests"), _store(spark, tables_dir))


def search_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.request_hit_counts(read_table(spark, tables_dir, "search_requests"), _store(spark, tables_dir))


def export_store_docs(spark: SparkSession, store_path: str, out_path: str) -> DataFrame:
    """Write the store as JSON lines under ``out_path``; returns (doc_id, json)."""
    docs = documents.to_json_docs(read_store(spark, store_path))
    documents.write_json_lines(docs, out_path)
    return docs


def export_search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_store_docs(spark, table_path(tables_dir, "alert_store"), run_dir(spark, "export_search_docs"))


def bulk_send_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the store in batches of 500 to a folder-backed index; one status row per batch.

    The status rows are written once, so reading them again sends nothing again.
    """
    target = run_dir(spark, "bulk_send_status")
    if target.startswith("file:"):
        target = target[len("file:"):]
    docs = documents.to_json_docs(_store(spark, tables_dir))
    status = bulk.send_in_batches(docs, bulk.FolderIndex(target))
    status_path = run_dir(spark, "bulk_send_status-rows")
    status.write.parquet(status_path)
    return spark.read.schema(status.schema).parquet(status_path)


# Reference SQL (DuckDB dialect) over views named like the tables; tests
# compare the jobs above with them.
_PORT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_STORE_COLS = ", ".join(S.STORE_COLUMNS)

SEARCH_PROFILE_ROWS_SQL = f"""
SELECT coalesce(event_id, sha256(CAST(ingest_seq AS VARCHAR))) AS doc_id, event_id,
  CASE WHEN regexp_matches(detected_at, '{_STRICT}') THEN try_cast(detected_at AS TIMESTAMP) END AS detected_at,
  src_ip, try_cast(nullif(regexp_extract(src_port, '{_PORT}', 1), '') AS INTEGER) AS src_port,
  dst_ip, try_cast(nullif(regexp_extract(dst_port, '{_PORT}', 1), '') AS INTEGER) AS dst_port,
  protocol, threat_category, threat_name, threat_level,
  regexp_replace(details, '[ \\t\\n\\r\\f\\x{{0B}}]+', ' ', 'g') AS details,
  load_id, ingest_seq AS load_seq, ingest_seq
FROM alert_rows
"""

ASSIGN_DOC_IDS_SQL = """
SELECT ingest_seq, coalesce(event_id, sha256(CAST(ingest_seq AS VARCHAR))) AS doc_id FROM alert_rows"""

INGEST_ALERT_ROWS_SQL = f"""
WITH inc AS ({SEARCH_PROFILE_ROWS_SQL}),
allrows AS (
  SELECT doc_id, event_id, detected_at, src_ip, src_port, dst_ip, dst_port, protocol, threat_category,
    threat_name, threat_level, details, CAST(detected_at AS DATE) AS event_date, load_id, load_seq FROM inc
  UNION ALL SELECT {_STORE_COLS} FROM alert_store)
SELECT {_STORE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY load_id DESC, load_seq DESC) AS rn FROM allrows)
WHERE rn = 1"""

STORE_LOAD_CHANGES_SQL = f"""
WITH inc AS ({SEARCH_PROFILE_ROWS_SQL}),
seq AS (
  SELECT ingest_seq AS seq, 1 AS src, doc_id, event_id, detected_at, src_ip, src_port, dst_ip, dst_port,
    protocol, threat_category, threat_name, threat_level, details FROM inc
  UNION ALL SELECT NULL, 0, doc_id, event_id, detected_at, src_ip, src_port, dst_ip, dst_port, protocol,
    threat_category, threat_name, threat_level, details FROM alert_store),
lagged AS (
  SELECT seq, src, doc_id,
    row_number() OVER w AS pos,
    lag(struct_pack(event_id, detected_at, src_ip, src_port, dst_ip, dst_port, protocol, threat_category,
      threat_name, threat_level, details)) OVER w AS prev,
    struct_pack(event_id, detected_at, src_ip, src_port, dst_ip, dst_port, protocol, threat_category,
      threat_name, threat_level, details) AS cur
  FROM seq WINDOW w AS (PARTITION BY doc_id ORDER BY src, seq))
SELECT seq AS ingest_seq, doc_id,
  CASE WHEN pos = 1 THEN 'insert' WHEN prev IS NOT DISTINCT FROM cur THEN 'same' ELSE 'update' END AS change
FROM lagged WHERE src = 1"""

STORE_SNAPSHOT_DIFF_SQL = f"""
WITH new AS ({INGEST_ALERT_ROWS_SQL}),
j AS (SELECT coalesce(o.doc_id, n.doc_id) AS doc_id,
        o.doc_id IS NULL AS ins, n.doc_id IS NULL AS rem,
        struct_pack(o.event_id, o.detected_at, o.src_ip, o.src_port, o.dst_ip, o.dst_port, o.protocol,
          o.threat_category, o.threat_name, o.threat_level, o.details, o.event_date, o.load_id, o.load_seq) AS a,
        struct_pack(n.event_id, n.detected_at, n.src_ip, n.src_port, n.dst_ip, n.dst_port, n.protocol,
          n.threat_category, n.threat_name, n.threat_level, n.details, n.event_date, n.load_id, n.load_seq) AS b
      FROM alert_store o FULL OUTER JOIN new n ON o.doc_id = n.doc_id)
SELECT doc_id, CASE WHEN ins THEN 'inserted' WHEN rem THEN 'removed'
  WHEN a IS NOT DISTINCT FROM b THEN 'unchanged' ELSE 'replaced' END AS change
FROM j"""

SEARCH_THREAT_NAME_SQL = f"""
SELECT {_STORE_COLS} FROM alert_store WHERE threat_name = '{SEARCH_NAME}'"""

SEARCH_IP_SQL = f"""
SELECT {_STORE_COLS} FROM alert_store WHERE src_ip = '{SEARCH_IP}' OR dst_ip = '{SEARCH_IP}'"""

SEARCH_TIME_RANGE_SQL = f"""
SELECT {_STORE_COLS} FROM alert_store
WHERE detected_at BETWEEN TIMESTAMP '{SEARCH_START}' AND TIMESTAMP '{SEARCH_END}'"""

SEARCH_ALL_SQL = f"""
SELECT {_STORE_COLS} FROM alert_store
WHERE detected_at BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND TIMESTAMP '{SEARCH_NOW}'"""

_TOKENS = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"

SEARCH_THREAT_TOKENS_SQL = f"""
SELECT doc_id, threat_name, score FROM (
  SELECT doc_id, threat_name,
    CAST(len(list_intersect(list_distinct(regexp_extract_all(lower(threat_name), '{_TOKENS}')),
      list_distinct(regexp_extract_all(lower('{SEARCH_TEXT}'), '{_TOKENS}')))) AS INTEGER) AS score
  FROM alert_store WHERE threat_name IS NOT NULL)
WHERE score > 0"""

THREAT_TOKEN_INDEX_SQL = f"""
SELECT token, count(*) AS doc_count, count(DISTINCT threat_name) AS distinct_names FROM (
  SELECT threat_name, unnest(list_distinct(regexp_extract_all(lower(threat_name), '{_TOKENS}'))) AS token
  FROM alert_store WHERE threat_name IS NOT NULL)
GROUP BY token"""

IP_DAILY_INDEX_SQL = """
SELECT ip, event_date, count(*) AS hits FROM (
  SELECT src_ip AS ip, event_date FROM alert_store WHERE detected_at IS NOT NULL AND src_ip IS NOT NULL
  UNION ALL
  SELECT dst_ip, event_date FROM alert_store
  WHERE detected_at IS NOT NULL AND dst_ip IS NOT NULL AND dst_ip IS DISTINCT FROM src_ip)
GROUP BY ip, event_date"""

_REQUEST_MATCHES_SQL = """
WITH req AS (
  SELECT *, CASE WHEN threat_name IS NOT NULL AND threat_name <> '' THEN 1
                 WHEN ip IS NOT NULL AND ip <> '' THEN 2
                 WHEN start_at IS NOT NULL AND end_at IS NOT NULL THEN 3 ELSE 4 END AS rule
  FROM search_requests),
m AS (
  SELECT r.request_id, r.max_hits, s.* FROM req r JOIN alert_store s ON
    (r.rule = 1 AND s.threat_name = r.threat_name)
    OR (r.rule = 2 AND (s.src_ip = r.ip OR s.dst_ip = r.ip))
    OR (r.rule = 3 AND s.detected_at BETWEEN r.start_at AND r.end_at)
    OR (r.rule = 4 AND s.detected_at BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND r.submitted_at)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY detected_at DESC NULLS LAST, doc_id) AS rn
  FROM m)"""

SEARCH_REQUESTS_BATCH_SQL = _REQUEST_MATCHES_SQL + """
SELECT request_id, doc_id, strftime(detected_at, '%Y-%m-%d %H:%M:%S') AS time,
  concat_ws(':', src_ip, CAST(src_port AS VARCHAR)) AS source,
  concat_ws(':', dst_ip, CAST(dst_port AS VARCHAR)) AS destination,
  threat_name, threat_level, details
FROM ranked WHERE max_hits IS NULL OR rn <= max_hits"""

SEARCH_HIT_COUNTS_SQL = _REQUEST_MATCHES_SQL + """
SELECT q.request_id, count(k.doc_id) AS hits FROM search_requests q
LEFT JOIN (SELECT * FROM ranked WHERE max_hits IS NULL OR rn <= max_hits) k USING (request_id)
GROUP BY q.request_id"""
