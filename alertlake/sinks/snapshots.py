"""Versioned snapshot folders on plain Parquet.

A merge never writes over the snapshot it reads: each one lands in a new
``snapshot-NNNNNN`` folder under the store root. Only after Spark has
committed that write, and any tables that belong beside it, does the writer
add a one-row marker under ``versions/version=N``, so a version counts exactly
when its marker exists.
Readers always take the newest marked version and never see a half-written
one; a run killed part-way leaves no marker and simply writes the same
version again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sinks.tables import write_partitioned

PREFIX = "snapshot-"


def _markers(root: str) -> str:
    return f"{root}/versions"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose write has committed, ascending."""
    try:
        rows = (
            spark.read.schema("committed_at timestamp, version int")
            .parquet(_markers(root))
            .select("version")
            .distinct()
            .collect()
        )
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(int(r["version"]) for r in rows)


def snapshot_path(root: str, version: int) -> str:
    return f"{root}/{PREFIX}{version:06d}"


def beside(snapshot: str, name: str) -> str:
    """Folder of the table ``name`` that was written along with a snapshot."""
    root, folder = snapshot.rsplit("/", 1)
    return f"{root}/{name}-{folder.removeprefix(PREFIX)}"


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return snapshot_path(root, versions[-1]) if versions else None


def latest_before(spark: SparkSession, root: str, version: int, known: list[int] | None = None) -> str | None:
    """The newest committed snapshot older than ``version`` (``known``: versions already listed)."""
    versions = committed_versions(spark, root) if known is None else known
    older = [v for v in versions if v < version]
    return snapshot_path(root, older[-1]) if older else None


def _mark(spark: SparkSession, root: str, version: int) -> None:
    marker = spark.range(1).select(F.current_timestamp().alias("committed_at"))
    marker.write.mode("overwrite").parquet(f"{_markers(root)}/version={version}")


def write_version(
    df: DataFrame,
    root: str,
    version: int,
    partition_by: list[str] | None = None,
    rebalance: bool = True,
    known: list[int] | None = None,
    along: dict[str, DataFrame] | None = None,
) -> str:
    """Write ``df`` as exactly ``version`` and mark it; a committed version is left as it is.

    The tables of ``along`` are written ``beside`` it before the mark.

    ``known`` passes versions the caller has just listed, saving a second listing.
    """
    spark = df.sparkSession
    path = snapshot_path(root, version)
    if version in (committed_versions(spark, root) if known is None else known):
        return path
    if partition_by:
        write_partitioned(df, path, partition_by, rebalance=rebalance)
    else:
        df.write.mode("overwrite").parquet(path)
    for name, table in (along or {}).items():
        table.write.mode("overwrite").parquet(beside(path, name))
    _mark(spark, root, version)
    return path


def write_snapshot(
    df: DataFrame, root: str, partition_by: list[str] | None = None, along: dict[str, DataFrame] | None = None
) -> str:
    """Write ``df`` as the next version under ``root``, with the tables of ``along`` beside it; returns its path."""
    versions = committed_versions(df.sparkSession, root)
    return write_version(df, root, (versions[-1] + 1) if versions else 1, partition_by, along=along)
