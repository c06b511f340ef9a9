"""Parquet tables of alerts, read with explicit schemas.

Reading with a declared schema skips inference and keeps every raw alert
field as text, so nothing is lost before the cleaning profiles decide what
a value means.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from alertlake import schema as S

RAW_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + list(S.RAW_ALERT_SCHEMA.fields)
)

ALERT_DOCS_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType()), T.StructField("body", T.StringType())]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SEARCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("threat_name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("start_at", T.TimestampNTZType()),
        T.StructField("end_at", T.TimestampNTZType()),
        T.StructField("max_hits", T.IntegerType()),
    ]
)

_SCHEMAS = {
    "alert_rows": RAW_ROWS_SCHEMA,
    "alert_store": S.STORE_SCHEMA,
    "alert_docs": ALERT_DOCS_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def raw_alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_rows")


def alert_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_store")


def read_cleaned(spark: SparkSession, path: str, keys: str = "ingest_seq long") -> DataFrame:
    """A cleaned table written by the cleaning jobs (Parquet partitioned by event_date).

    ``keys`` declares the columns that identify a row, as ``name type, ...``.
    """
    return spark.read.schema(f"{keys}, {S.CLEANED_TYPES}").parquet(path)
