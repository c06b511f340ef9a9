"""Streaming readers for landed alert files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from alertlake.sources.tables import ALERT_DOCS_SCHEMA, RAW_ROWS_SCHEMA


def _limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """Each trigger takes whole files: up to ``max_bytes`` of them (one at least) if given, else ``max_files``.

    A size suits a backlog of many small files, where each trigger costs far more than the file it would read.
    """
    if max_bytes:
        return reader.option("maxBytesPerTrigger", max_bytes)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def raw_alert_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Raw alert rows as a stream, read as text with the raw-row schema."""
    return _limited(spark.readStream.schema(RAW_ROWS_SCHEMA), max_files_per_trigger, max_bytes_per_trigger).parquet(landing)


def doc_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """JSON search documents (load_id, body) as a stream."""
    return _limited(spark.readStream.schema(ALERT_DOCS_SCHEMA), max_files_per_trigger, max_bytes_per_trigger).parquet(landing)
