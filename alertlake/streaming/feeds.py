"""Streaming feeds and counts over raw alert rows.

* ``start_critical_feed``: every critical alert once, appended to a Parquet
  feed (the file sink's own log makes it exactly once across restarts).
* ``start_dedup``: each event id passes once, however late its repeats come;
  rows without an id all pass. Seen ids live in the JVM state store.
* ``start_hourly_counts``: per-hour counts of detection time, late rows
  included; the whole (time-span bounded) table is republished per batch.
* ``start_watermarked_counts``: per-hour counts with a lateness allowance;
  a window is written once the watermark passes it and later rows drop.
* ``start_session_windows``: per-source sessions with a gap, merged or split
  as late rows arrive, kept as a session table between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alertlake.operators import behavior as B
from alertlake.operators import report as R
from alertlake.plans.cleaning import report_profile
from alertlake.sinks.snapshots import committed_versions, latest_before, latest_snapshot, write_version
from alertlake.streaming.sources import raw_alert_stream


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


# ------------------------------------------------------------------ critical feed


def start_critical_feed(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> StreamingQuery:
    cleaned = report_profile(raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger), keep=["ingest_seq", "received_at"])
    feed = R.critical_events(cleaned, extra=["received_at"])
    return _run(feed.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


# ------------------------------------------------------------------ dedup


class FirstArrivalWriter:
    """``foreachBatch`` function writing the ids first seen in each batch.

    The streaming aggregate keeps, per id, its earliest row and the batch
    times of its first and latest sightings; an id is new exactly when both
    are the current batch. Output goes to ``out/batch_id=N`` so a replayed
    batch rewrites its own rows.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        new = updated.where(F.col("first_seen") == F.col("last_seen")).select(
            "first.ingest_seq", "first.event_id", "first.received_at"
        )
        new.write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")


def start_dedup(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> StreamingQuery:
    """Pass each event id once (its earliest arrival); rows without an id all pass.

    The state is a JVM streaming aggregate keyed by id: the earliest row by
    arrival position and the micro-batch times of the first and latest
    sighting. A row without an id is keyed by its own arrival position, so it
    forms a group of its own and always passes.
    """
    key = F.coalesce(F.concat(F.lit("id:"), F.col("event_id")), F.concat(F.lit("seq:"), F.col("ingest_seq").cast("string")))
    rows = raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger).select(
        key.alias("_key"),
        F.struct("ingest_seq", "event_id", "received_at").alias("_row"),
        F.col("ingest_seq"),
        F.current_timestamp().alias("_batch_time"),
    )
    firsts = rows.groupBy("_key").agg(
        F.min_by("_row", "ingest_seq").alias("first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )
    writer = firsts.writeStream.outputMode("update").foreachBatch(FirstArrivalWriter(out))
    return _run(writer, checkpoint)


def first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("ingest_seq", "event_id", "received_at")


# ------------------------------------------------------------------ hourly counts


def _hourly(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("detected_at").isNotNull())
        .groupBy(F.window("detected_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), R.critical_count().alias("critical_events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "critical_events",
        )
    )


def start_hourly_counts(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> StreamingQuery:
    """Complete-mode hourly counts; each batch publishes the table as snapshot batch_id + 1."""
    cleaned = report_profile(raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger), keep=["ingest_seq"])

    def publish(table: DataFrame, batch_id: int) -> None:
        write_version(table, out_root, batch_id + 1)

    return _run(_hourly(cleaned).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _as_instant(wall_clock: str) -> "F.Column":
    """Wall-clock time read as UTC, as the instant type watermarks require (no zone involved)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.col(wall_clock))
    return F.timestamp_micros(micros)


def _as_wall_clock(instant: str) -> "F.Column":
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(instant)), F.expr(_EPOCH_NTZ))


def start_watermarked_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append-mode hourly counts: a window is final once the watermark passes its end.

    Alerts dated over a day after their arrival come from a wrong clock and are
    left out; one of them would close every window up to its date.
    """
    stream = raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    cleaned = report_profile(stream, keep=["received_at"])
    counts = (
        cleaned.where("detected_at <= received_at + INTERVAL 1 DAY")
        .withColumn("event_time", _as_instant("detected_at"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), R.critical_count().alias("critical_events"))
        .select(
            _as_wall_clock("w.start").alias("window_start"),
            _as_wall_clock("w.end").alias("window_end"),
            "events",
            "critical_events",
        )
    )
    return _run(counts.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def latest_table(spark: SparkSession, out_root: str) -> DataFrame | None:
    path = latest_snapshot(spark, out_root)
    return spark.read.parquet(path) if path else None


# ------------------------------------------------------------------ sessions

SESSION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("src_ip", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
        T.StructField("worst_severity", T.IntegerType()),
        T.StructField("threats", T.ArrayType(T.StringType())),
    ]
)


class SessionBatchWriter:
    """``foreachBatch`` function folding each batch into the session table."""

    def __init__(self, out_root: str, gap_minutes: int = 30):
        self.out_root = out_root
        self.gap_minutes = gap_minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = committed_versions(spark, self.out_root)
        if batch_id + 1 in known:
            return
        pieces = B.session_pieces(report_profile(batch, keep=["ingest_seq"]), self.gap_minutes)
        prev = latest_before(spark, self.out_root, batch_id + 1, known)
        if prev:
            pieces = spark.read.schema(SESSION_STATE_SCHEMA).parquet(prev).unionByName(pieces)
        write_version(B.merge_sessions(pieces, self.gap_minutes), self.out_root, batch_id + 1, known=known)


def start_session_windows(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> StreamingQuery:
    stream = raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    return _run(stream.writeStream.foreachBatch(SessionBatchWriter(out_root)), checkpoint)


def session_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The current sessions in the shape of the batch session report."""
    path = latest_snapshot(spark, out_root)
    return B.sessions_report(spark.read.schema(SESSION_STATE_SCHEMA).parquet(path))
