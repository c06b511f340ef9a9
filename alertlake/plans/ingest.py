"""Load jobs for every alert source: raw rows, CSV exports, JSON documents
and spreadsheets, into the cleaned table or the keyed store.

Jobs with a path signature are the ones to run on a cluster; the
``(spark, tables_dir)`` variants run the same code over the Parquet tables
that hold the exports, writing under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake import schema as S
from alertlake.operators import store as ST
from alertlake.plans.cleaning import report_profile, search_profile
from alertlake.plans.store import read_store
from alertlake.session import run_dir
from alertlake.sinks.snapshots import beside, write_snapshot
from alertlake.sinks.tables import write_partitioned
from alertlake.sources import csv_exports, json_docs, workbooks
from alertlake.sources.tables import read_cleaned, read_path, read_table, table_path

CLEANED_ROW_COLUMNS = ["ingest_seq"] + S.CLEANED_COLUMNS


# ------------------------------------------------------------------ raw rows


def clean_rows_to_table(spark: SparkSession, rows_path: str, out_path: str) -> str:
    """Clean raw alert rows by the report profile and write Parquet partitioned by event_date."""
    raw = read_path(spark, rows_path, "alert_rows")
    cleaned = report_profile(raw, keep=["ingest_seq"])
    return write_partitioned(cleaned, out_path, ["event_date"])


def clean_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean_rows_to_table(spark, table_path(tables_dir, "alert_rows"), run_dir(spark, "clean_alert_rows"))
    return read_cleaned(spark, out, "ingest_seq long").select(*CLEANED_ROW_COLUMNS)


# ------------------------------------------------------------------ CSV exports


def parse_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_exports.parse_exports(read_table(spark, tables_dir, "export_files"))


def csv_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_exports.malformed_records(read_table(spark, tables_dir, "export_files"))


def csv_files_missing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose header lacks any of the eleven alert columns, with the missing names."""
    return csv_exports.files_missing_headers(read_table(spark, tables_dir, "export_files"))


CSV_STORE_COLUMNS = S.STORE_COLUMNS[:-1] + ["source_file", "record_no"]


def merge_csv_records(store: DataFrame, files: DataFrame) -> DataFrame:
    """The store after merging every export record; the latest record per doc_id wins.

    Export files arrive after every store load, so a record beats the store row
    with its doc_id; among records the greatest (exported_at, file_name,
    record_no) wins.
    """
    recs = csv_exports.split_records(files, keep=["exported_at"])
    return merge_record_alerts(store, csv_exports.records_to_alerts(recs, keep=["file_name", "record_no", "exported_at"]))


def merge_record_alerts(store: DataFrame, alerts: DataFrame) -> DataFrame:
    """``merge_csv_records`` for records that are split already (file_name, record_no, exported_at and text fields)."""
    typed = search_profile(alerts, keep=["file_name", "record_no", "exported_at"])
    key_text = F.concat(F.col("file_name"), F.lit(":"), F.col("record_no").cast("string"))
    incoming = typed.select(
        ST.doc_key("event_id", key_text).alias("doc_id"),
        *S.RAW_FIELDS,
        F.to_date("detected_at").alias("event_date"),
        F.lit(None).cast("bigint").alias("load_id"),
        F.col("file_name").alias("source_file"),
        F.col("record_no").cast("int").alias("record_no"),
        F.lit(1).alias("_src"),
        "exported_at",
    )
    old = store.select(
        *S.STORE_COLUMNS[:-1],
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("record_no"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
    )
    order = [
        F.col("_src").desc(),
        F.col("exported_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("record_no").desc_nulls_last(),
        F.col("load_id").desc_nulls_last(),
    ]
    return ST.latest_per_key(incoming.unionByName(old), "doc_id", order).select(*CSV_STORE_COLUMNS)


def ingest_csv_files(spark: SparkSession, files: DataFrame, store_path: str, out_root: str) -> tuple[str, str]:
    """Merge export files (file_name, exported_at, content) into a new store snapshot
    and write, beside it, the files whose header lacks one of the eleven columns.

    Returns (snapshot folder, missing-header report folder).
    """
    merged = merge_csv_records(read_store(spark, store_path), files)
    missing = csv_exports.files_missing_headers(files)
    snapshot = write_snapshot(merged, out_root, ["event_date"], along={"missing-headers": missing})
    return snapshot, beside(snapshot, "missing-headers")


def ingest_csv_folder(spark: SparkSession, export_folder: str, store_path: str, out_root: str) -> tuple[str, str]:
    """Load a folder of CSV exports of any size into the store (see ``ingest_csv_files``)."""
    records, headers = csv_exports.staged_records(csv_exports.read_export_records(spark, export_folder), run_dir(spark, "csv-records"))
    merged = merge_record_alerts(read_store(spark, store_path), csv_exports.records_by_header(records, headers))
    snapshot = write_snapshot(merged, out_root, ["event_date"], along={"missing-headers": csv_exports.headers_missing(headers)})
    return snapshot, beside(snapshot, "missing-headers")


def ingest_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "export_files")
    snapshot, _ = ingest_csv_files(
        spark, files, table_path(tables_dir, "alert_store"), run_dir(spark, "ingest_csv_exports")
    )
    columns = T.StructType(S.STORE_SCHEMA.fields[:-1]).add("source_file", T.StringType()).add("record_no", T.IntegerType())
    return spark.read.schema(columns).parquet(snapshot).select(*CSV_STORE_COLUMNS)


# ------------------------------------------------------------------ JSON documents


def parse_search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_docs.parse_search_docs(read_table(spark, tables_dir, "alert_docs"))


def rejected_search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_docs.rejected_docs(read_table(spark, tables_dir, "alert_docs"))


def keyed_docs(docs: DataFrame) -> DataFrame:
    """Store rows of every JSON-object document, keyed, with the body kept as ``_body``
    for ordering repeats within a load."""
    parsed = json_docs.parse_docs(docs)
    return parsed.select(
        ST.doc_key("event_id", F.col("body")).alias("doc_id"),
        "event_id",
        "detected_at",
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "protocol",
        "threat_category",
        "threat_name",
        "threat_level",
        F.regexp_replace("details", S.ASCII_SPACE_RUN, " ").alias("details"),
        F.to_date("detected_at").alias("event_date"),
        "load_id",
        F.lit(None).cast("bigint").alias("load_seq"),
        F.col("body").alias("_body"),
    )


def doc_order() -> list:
    """Greatest load_id first, then the greatest body text, then the store's arrival order."""
    return [
        F.col("load_id").desc_nulls_last(),
        F.col("_body").desc_nulls_last(),
        F.col("load_seq").desc_nulls_last(),
    ]


def merge_json_docs(store: DataFrame, docs: DataFrame) -> DataFrame:
    """The store after merging every JSON-object document; the greatest load_id wins,
    then the greatest body text, so identical repeats collapse to one row."""
    old = store.select(*S.STORE_COLUMNS, F.lit(None).cast("string").alias("_body"))
    both = keyed_docs(docs).unionByName(old)
    return ST.latest_per_key(both, "doc_id", doc_order()).select(*S.STORE_COLUMNS)


def ingest_docs_into_store(spark: SparkSession, docs: DataFrame, store_path: str, out_root: str) -> tuple[str, str]:
    """Merge documents into a new snapshot and quarantine the bodies that are not
    JSON objects beside it; returns (snapshot folder, quarantine folder)."""
    merged = merge_json_docs(read_store(spark, store_path), docs)
    snapshot = write_snapshot(merged, out_root, ["event_date"], along={"quarantine": json_docs.rejected_docs(docs)})
    return snapshot, beside(snapshot, "quarantine")


def ingest_json_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "alert_docs")
    snapshot, _ = ingest_docs_into_store(
        spark, docs, table_path(tables_dir, "alert_store"), run_dir(spark, "ingest_json_docs")
    )
    return read_store(spark, snapshot)


# ------------------------------------------------------------------ workbooks


WORKBOOK_COLUMNS = ["file_name", "row_no"] + S.CLEANED_COLUMNS


def clean_workbook_files(files: DataFrame, out_path: str) -> tuple[str, str]:
    """Decode, clean by the report profile and write partitioned by event_date;
    files that cannot be opened are listed in a table beside it.

    Returns (table folder, failed-files folder). Files are decoded where they
    lie, one task per group of files.
    """
    rows = workbooks.parse_workbooks(files)
    cleaned = report_profile(rows, keep=["file_name", "row_no"])
    write_partitioned(cleaned, out_path, ["event_date"])
    failed_path = out_path.rstrip("/") + "-failed-files"
    workbooks.failed_files(files).write.mode("overwrite").parquet(failed_path)
    return out_path, failed_path


def clean_workbook_folder(spark: SparkSession, folder: str, out_path: str) -> tuple[str, str]:
    return clean_workbook_files(workbooks.read_workbook_folder(spark, folder), out_path)


def workbook_open_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet exports that cannot be opened, with the reason."""
    return workbooks.failed_files(read_table(spark, tables_dir, "workbook_files"))


def parse_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.parse_workbooks(read_table(spark, tables_dir, "workbook_files"))


def clean_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "workbook_files")
    out, _failed = clean_workbook_files(files, run_dir(spark, "clean_workbooks"))
    return read_cleaned(spark, out, "file_name string, row_no int").select(*WORKBOOK_COLUMNS)
