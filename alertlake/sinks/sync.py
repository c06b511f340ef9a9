"""Keep an external index up to date: send only documents that it lacks, and remember what it accepted.

The record of an index is a folder with one table per run. Each run compares the
documents with what earlier runs delivered, sends the difference in batches and
writes which batches were accepted. A batch that fails stays out of the record,
so the next run sends it again, and only it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.sinks.bulk import Sender, attempted
from alertlake.sinks.snapshots import committed_versions, snapshot_path, write_version

RECORD = "batch int, rows int, attempts int, error string, documents array<struct<doc_id:string, digest:string>>"
RECORD_COLUMNS = ["batch", "rows", "attempts", "error", "documents"]


def _digested(docs: DataFrame) -> DataFrame:
    return docs.withColumn("digest", F.sha2("json", 256))


def start_record(docs: DataFrame, record: str) -> None:
    """Note that an index holds ``docs`` (doc_id, json) already."""
    held = F.array(F.struct("doc_id", "digest")).alias("documents")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("batch", "int"), ("rows", "int"), ("attempts", "int"), ("error", "string"))]
    write_version(_digested(docs).select(*nothing, held), record, 1)


def delivered(spark: SparkSession, record: str) -> DataFrame:
    """(doc_id, digest) of the latest accepted version of each document."""
    runs = [
        spark.read.schema(RECORD).parquet(snapshot_path(record, v)).select("*", F.lit(v).alias("run")) for v in committed_versions(spark, record)
    ]
    accepted = spark.createDataFrame([], f"{RECORD}, run int")
    for run in runs:
        accepted = accepted.unionByName(run)
    each = accepted.where("error is null").select("run", F.inline("documents"))
    return each.groupBy("doc_id").agg(F.max_by("digest", "run").alias("digest"))


def sync(docs: DataFrame, record: str, send: Sender, batch_size: int = 500, attempts: int = 3, backoff_seconds: float = 1.0) -> DataFrame:
    """Send the documents of ``docs`` (doc_id, json) that the index lacks or holds in another version.

    Returns one row per batch (batch, rows, attempts, error and its documents);
    error is null if the batch was accepted. ``send(run, batch, documents)``
    raises on failure. Batches are numbered through, whatever task sends them. If a
    task is lost, its batches are sent again under the same numbers.
    """
    spark = docs.sparkSession
    run = max(committed_versions(spark, record), default=0) + 1
    held = delivered(spark, record).withColumnRenamed("digest", "held")
    lacking = _digested(docs).join(held, "doc_id", "left").where("held is null or held <> digest").select("doc_id", "json", "digest")

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 20)

        def sent(rows: pa.Table) -> pa.RecordBatch:
            number, rows = next(numbers), rows.combine_chunks()
            tried, error = attempted(lambda _, b, r: send(run, b, r), 0, number, rows.select(["doc_id", "json"]).to_pylist(), attempts, backoff_seconds)
            held = pa.StructArray.from_arrays([rows[c].chunk(0) for c in ("doc_id", "digest")], ["doc_id", "digest"])
            columns = [*[pa.array([v], pa.int32()) for v in (number, len(rows), tried)], pa.array([error], pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), held)], RECORD_COLUMNS)

        waiting = None
        for frame in map(lambda b: pa.Table.from_batches([b]), batches):
            waiting = pa.concat_tables([waiting, frame]) if waiting else frame
            while len(waiting) >= batch_size:
                yield sent(waiting[:batch_size])
                waiting = waiting[batch_size:]
        if waiting:
            yield sent(waiting)

    path = write_version(lacking.mapInArrow(deliver, RECORD), record, run)
    return spark.read.schema(RECORD).parquet(path)
