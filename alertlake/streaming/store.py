"""Streaming loads into the keyed alert store.

Each micro-batch adds its rows to the store as a layer of changes (see
``alertlake.sinks.layers``), so it writes in proportion to itself; the latest
arrival wins, exactly as in the batch load. The result does not depend on how
rows are split into batches, because the winner per key is chosen by the rows'
own arrival order. After the layer, the batch writes its commit record (rows per
load); both writes are keyed by the batch id, so a batch replayed after a crash
leaves its own output as it is and a reader only ever sees committed layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alertlake import schema as S
from alertlake.operators import store as ST
from alertlake.plans.ingest import doc_order, keyed_docs
from alertlake.plans.store import normalized_rows
from alertlake.sinks.layers import add_layer, read_layers
from alertlake.sources import json_docs
from alertlake.streaming.sources import doc_stream, raw_alert_stream

#: Store columns, and the document text that decides between documents of one load.
LAYER_SCHEMA = T.StructType([*S.STORE_SCHEMA.fields, T.StructField("_body", T.StringType())])


class StoreBatchWriter:
    """``foreachBatch`` function that adds raw alert rows to the store."""

    def __init__(self, initial_store: str, store_root: str, commits_root: str):
        self.initial_store = initial_store
        self.store_root = store_root
        self.commits_root = commits_root

    def write_changes(self, batch: DataFrame, batch_id: int) -> str:
        incoming = ST.to_store_rows(normalized_rows(batch)).withColumn("_body", F.lit(None).cast("string"))
        return add_layer(incoming, self.store_root, batch_id + 1, self.initial_store, LAYER_SCHEMA, doc_order())

    def write_commit(self, batch: DataFrame, batch_id: int) -> None:
        record = batch.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        record.write.mode("overwrite").parquet(f"{self.commits_root}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_changes(batch, batch_id)
        self.write_commit(batch, batch_id)


def start_store_stream(
    spark: SparkSession,
    landing: str,
    initial_store: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    writer: StoreBatchWriter | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming store load; its layers go to ``store_root/store``."""
    writer = writer or StoreBatchWriter(initial_store, f"{store_root}/store", f"{store_root}/commits")
    stream = raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def committed_loads(spark: SparkSession, store_root: str) -> DataFrame:
    """Rows per load over every committed batch."""
    return (
        spark.read.parquet(f"{store_root}/commits")
        .groupBy("load_id")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def current_store(spark: SparkSession, store_root: str, initial_store: str) -> DataFrame:
    return read_layers(spark, f"{store_root}/store", initial_store, LAYER_SCHEMA, doc_order()).select(*S.STORE_COLUMNS)


class DocBatchWriter:
    """``foreachBatch`` function adding JSON documents to the store and
    writing bodies that are not JSON objects to the quarantine."""

    def __init__(self, initial_store: str, store_root: str, quarantine_root: str):
        self.initial_store = initial_store
        self.store_root = store_root
        self.quarantine_root = quarantine_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        add_layer(keyed_docs(batch), self.store_root, batch_id + 1, self.initial_store, LAYER_SCHEMA, doc_order())
        json_docs.rejected_docs(batch).write.mode("overwrite").parquet(f"{self.quarantine_root}/batch_id={batch_id}")


def start_doc_stream(
    spark: SparkSession,
    landing: str,
    initial_store: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    writer = DocBatchWriter(initial_store, f"{out_root}/store", f"{out_root}/quarantine")
    stream = doc_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
