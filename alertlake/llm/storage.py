"""Intermediate tables of multi-pass jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from alertlake.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, so later passes neither recompute it nor depend on one executor."""
    path = f"{run_dir(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
