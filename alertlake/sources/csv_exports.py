"""CSV export files: whole-file text split into alert records on executors.

Each export file is one row (file name, export time, text). Splitting uses
JVM regular expressions only, so it runs inside Spark's generated code and
scales with the number of files:

* a leading byte-order mark is dropped;
* a record is a comma-separated list of fields ending at LF, CR LF or the end;
  a field in double quotes may hold commas, line breaks and doubled quotes;
* blank lines are skipped;
* the first record is the header, and columns are found by header name, so
  files may order their columns freely and carry extra ones.

Possessive quantifiers keep the matcher linear in the text length, so long
quoted payloads cannot blow the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake import schema as S

# A leading byte-order mark.
BOM = r"^\x{FEFF}"

# Text up to a comma or line end; a lone CR belongs to it.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# A quote is special only at the start of a field. A quoted field that the file
# cuts off runs to the end; text behind a closing quote stays in the field.
_FIELD = r'"(?:[^"]++|"")*+(?:"' + _PLAIN + r"|\z)|" + _PLAIN
_RECORD = r"((?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+)(?:\r?\n|\z)"
# Each field with the comma before it; records get a leading comma first, so
# an empty first field is found like any other.
_FIELDS = r",(" + _FIELD + r")"


def _unquote_expr(x: Column) -> Column:
    quoted = F.regexp_extract(x, r'(?s)^"((?:[^"]++|"")*+)', 1)
    behind = F.regexp_extract(x, r'(?s)^"(?:[^"]++|"")*+"(.*)\z', 1)
    inner = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), behind)
    return F.nullif(F.when(x.startswith('"'), inner).otherwise(x), F.lit(""))


def _split_fields(record: Column) -> Column:
    """Raw field texts of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELDS), 1)


def split_records(
    files: DataFrame, name_col: str = "file_name", text_col: str = "content", keep: list[str] | None = None
) -> DataFrame:
    """(file_name, record_no, fields, header, *keep) per data record; record_no counts from 1."""
    keep = keep or []
    text = F.regexp_replace(F.col(text_col), BOM, "")
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != "")
    per_file = files.select(F.col(name_col).alias("file_name"), *keep, records.alias("_records"))
    split = _split_fields(F.col("_record"))
    header = F.transform(_split_fields(F.col("_records")[0]), lambda x: _unquote_expr(x))
    return per_file.select(
        "file_name",
        *keep,
        header.alias("header"),
        F.posexplode(F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(0)))).alias(
            "_pos", "_record"
        ),
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        split.alias("fields"),
        "header",
        *keep,
    )


def records_to_alerts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Name the eleven alert fields by header; a missing column or a short record gives NULL."""
    keep = keep or ["file_name", "record_no"]
    cols = []
    for header, name in S.HEADER_TO_NAME.items():
        pos = F.array_position(F.col("header"), header)
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        cols.append(_unquote_expr(value).alias(name))
    return records.select(*keep, *cols)


def parse_exports(files: DataFrame) -> DataFrame:
    """Alert records with named text columns, one row per data record (repeats kept)."""
    return records_to_alerts(split_records(files))


def malformed_records(files: DataFrame) -> DataFrame:
    """Data records with fewer fields than their file's header."""
    recs = split_records(files)
    return recs.select(
        "file_name",
        "record_no",
        F.size("fields").cast("int").alias("fields"),
        F.size("header").cast("int").alias("expected"),
    ).where(F.col("fields") < F.col("expected"))


def files_missing_headers(files: DataFrame) -> DataFrame:
    """Files whose header lacks any of the eleven alert columns, with the missing names."""
    text = F.regexp_replace(F.col("content"), BOM, "")
    first = F.regexp_extract(text, _RECORD, 1)
    header = F.transform(_split_fields(first), lambda x: _unquote_expr(x))
    return headers_missing(files.select("file_name", header.alias("header")))


def headers_missing(headers: DataFrame) -> DataFrame:
    """(file_name, missing_headers) of the files whose ``header`` lacks an alert column."""
    missing = F.filter(F.array(*[F.lit(h) for h in S.HEADER_TO_NAME]), lambda h: ~F.coalesce(F.array_contains("header", h), F.lit(False)))
    return headers.select("file_name", missing.alias("missing_headers")).where(F.size("missing_headers") > 0)


#: Columns that a file may have when it is read record by record.
MOST_COLUMNS = 64
RECORDS = "file_name string, exported_at timestamp_ntz, place long, fields array<string>"


def read_export_records(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The records of a folder tree of CSV exports, headers included: file_name, exported_at, place and fields.

    Spark's CSV reader goes through a file record by record, so files may have
    any size. place grows with the position inside a file; write the table
    before using it, so that places stay as they are.
    """
    columns = [f"c{i}" for i in range(MOST_COLUMNS)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in columns)).option("multiLine", True).option("escape", '"')
    files = reader.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).csv(folder)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.monotonically_increasing_id().alias("place"),
        F.array(*columns).alias("fields"),
    )


def staged_records(records: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """The records of ``read_export_records`` and their ``record_headers``, written under ``stage``."""
    spark = records.sparkSession
    records.write.parquet(f"{stage}/records")
    records = spark.read.parquet(f"{stage}/records")
    record_headers(records).write.parquet(f"{stage}/headers")
    return records, spark.read.parquet(f"{stage}/headers")


def record_headers(records: DataFrame) -> DataFrame:
    """(file_name, header, first) per file of ``read_export_records``: its first record, and where that stands."""
    header = F.transform(F.min_by("fields", "place"), lambda x: F.regexp_replace(x, BOM, ""))
    return records.groupBy("file_name").agg(header.alias("header"), F.min("place").alias("first"))


def records_by_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """(file_name, exported_at, record_no, eleven text fields) of the data records; columns are found by header name."""
    data = records.join(headers, "file_name").where("place > first")
    value = lambda header: F.nullif(F.try_element_at("fields", F.nullif(F.array_position("header", header).cast("int"), F.lit(0))), F.lit(""))
    return data.select(
        "file_name", "exported_at", (F.col("place") - F.col("first")).cast("int").alias("record_no"),
        *[value(header).alias(name) for header, name in S.HEADER_TO_NAME.items()],
    )
