"""Dashboard figures kept current while alerts stream into the store.

Every alert counts once, by its latest version. A micro-batch therefore changes
the counts by what its alerts are now, less what they were in the store before.
Only the alerts that it touches are read again; totals per severity, source,
protocol and hour carry over from batch to batch.

A batch first writes its counts, then its layer of the store, then the figures.
Each write is keyed by the batch id and left alone once committed. So the store
read for new counts never holds the batch itself, and a batch that is replayed
after a crash neither counts twice nor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake import schema as S
from alertlake.functions import columns as C
from alertlake.operators import store as ST
from alertlake.operators.report import chart_series, is_critical
from alertlake.plans.ingest import doc_order
from alertlake.plans.store import normalized_rows
from alertlake.sinks.layers import read_layers
from alertlake.sinks.snapshots import committed_versions, latest_before, latest_snapshot, snapshot_path, write_version
from alertlake.streaming.store import LAYER_SCHEMA, StoreBatchWriter, start_store_stream

_KEYS = ["severity", "src_ip", "protocol", "hour"]
_SUMS = ["n", "n_severity", "severity_sum"]
COUNTS_SCHEMA = "gid long, severity int, src_ip string, protocol string, hour int, n long, n_severity long, severity_sum long"
FIGURES_SCHEMA = "series string, rank int, label string, value double"


def counts(alerts: DataFrame) -> DataFrame:
    """Counts of store rows per single key; column ``sign`` is 1 for rows to add and -1 for rows to take back."""
    rows = alerts.select(
        "sign", C.severity_value(F.coalesce("threat_level", F.lit(S.MISSING_LEVEL))).alias("severity"),
        C.extract_ip("src_ip").alias("src_ip"), "protocol", C.event_hour("detected_at").alias("hour"),
    )
    summed = rows.groupingSets([[k] for k in _KEYS], *_KEYS).agg(
        F.grouping_id().alias("gid"), F.sum("sign").alias("n"),
        F.coalesce(F.sum(F.when(F.col("severity").isNotNull(), F.col("sign"))), F.lit(0)).alias("n_severity"),
        F.coalesce(F.sum(F.col("sign") * F.col("severity")), F.lit(0)).alias("severity_sum"),
    )
    return summed.select("gid", *_KEYS, *_SUMS)


def figures(counted: DataFrame) -> DataFrame:
    """Rows (series, rank, label, value): the chart series, and the numbers of alerts and of critical ones."""
    mean = F.when(F.col("n_severity") > 0, F.col("severity_sum") / F.col("n_severity"))
    charts = chart_series(counted.withColumn("mean_severity", mean))
    totals = counted.where("gid = 7").agg(  # gid 7: counts per severity
        F.sum("n").alias("total_events"), F.sum(F.when(is_critical(), F.col("n"))).alias("critical_events")
    )
    parts = [
        totals.select(F.lit(name).alias("series"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"),
                      F.coalesce(name, F.lit(0)).cast("double").alias("value"))
        for name in ("total_events", "critical_events")
    ]
    return charts.unionByName(parts[0]).unionByName(parts[1])


class DashboardBatchWriter(StoreBatchWriter):
    """``foreachBatch`` function that adds raw alert rows to the store and publishes the figures after them."""

    def __init__(self, initial_store: str, root: str):
        super().__init__(initial_store, f"{root}/store", f"{root}/commits")
        self.counts_root, self.figures_root = f"{root}/counts", f"{root}/figures"

    def write_counts(self, batch: DataFrame, version: int) -> DataFrame:
        """Counts after this batch; the store must not hold the batch yet, unless they are written already."""
        spark = batch.sparkSession
        known = committed_versions(spark, self.counts_root)
        if version not in known:
            incoming = ST.to_store_rows(normalized_rows(batch)).withColumn("_body", F.lit(None).cast("string"))
            store = read_layers(spark, self.store_root, self.initial_store, LAYER_SCHEMA, doc_order())
            before = store.join(incoming.select("doc_id").distinct(), "doc_id", "left_semi").select(LAYER_SCHEMA.fieldNames())
            after = ST.latest_per_key(before.unionByName(incoming.select(LAYER_SCHEMA.fieldNames())), "doc_id", doc_order())
            change = counts(after.withColumn("sign", F.lit(1)).unionByName(before.withColumn("sign", F.lit(-1))))
            earlier = latest_before(spark, self.counts_root, version, known)
            held = spark.read.schema(COUNTS_SCHEMA).parquet(earlier) if earlier else counts(store.withColumn("sign", F.lit(1)))
            total = held.unionByName(change).groupBy("gid", *_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS]).where("n != 0")
            write_version(total, self.counts_root, version, known=known)
        return spark.read.schema(COUNTS_SCHEMA).parquet(snapshot_path(self.counts_root, version))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counted = self.write_counts(batch, batch_id + 1)
        super().__call__(batch, batch_id)
        write_version(figures(counted), self.figures_root, batch_id + 1)


def start_dashboard(
    spark: SparkSession, landing: str, initial_store: str, root: str, checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream raw alerts from ``landing`` into the store under ``root`` and keep the figures there current."""
    writer = DashboardBatchWriter(initial_store, root)
    return start_store_stream(spark, landing, initial_store, root, checkpoint, max_files_per_trigger, available_now, writer, max_bytes_per_trigger)


def current_figures(spark: SparkSession, root: str, initial_store: str) -> DataFrame:
    """The figures last published, or those of the initial store before the first batch."""
    latest = latest_snapshot(spark, f"{root}/figures")
    if latest:
        return spark.read.schema(FIGURES_SCHEMA).parquet(latest)
    return figures(counts(spark.read.schema(LAYER_SCHEMA).parquet(initial_store).withColumn("sign", F.lit(1))))
