"""Date-partitioned Parquet tables with right-sized files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(
    df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite", rebalance: bool = True
) -> str:
    """Write ``df`` partitioned by ``partition_by``.

    A rebalance on the partition columns lets adaptive execution cut the
    output into advisory-size pieces per partition value: a busy day is split
    over several tasks, quiet days are combined, so each day gets a few
    well-sized files instead of one small file per input task. Callers whose
    rows already arrive grouped by partition (rows copied from an earlier
    snapshot, read one date folder per task) pass ``rebalance=False``.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return path


def write_csv_with_headers(df: DataFrame, path: str) -> str:
    """Write alert rows as CSV with the original Chinese export headers for the
    eleven alert fields; derived columns keep their names."""
    from alertlake import schema as S

    names = {v: k for k, v in S.HEADER_TO_NAME.items()}
    out = df.select(*[df[c].alias(names.get(c, c)) for c in df.columns])
    writer = out.write.mode("overwrite").option("header", True)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path
