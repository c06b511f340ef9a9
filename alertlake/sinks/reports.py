"""Report tables written as CSV for people and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write the (small, bounded) report table as one CSV file with a header."""
    out = report.coalesce(1).write.mode("overwrite").option("header", True)
    out.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).option("header", True).option("multiLine", True).csv(path)
