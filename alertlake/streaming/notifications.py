"""Notifications on critical alerts as they arrive, at most one per source and quiet time.

Each source keeps two numbers between triggers: when it was last notified, and
how many of its alerts were held back since. Inside a trigger its alerts are
taken in order of arrival, so the feed is the same however arrivals are
split into triggers, and a restart goes on from the state of the last finished
one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from alertlake.operators.report import filter_critical
from alertlake.plans.cleaning import report_profile
from alertlake.streaming.sources import raw_alert_stream

FEED = "ingest_seq long, received_at timestamp_ntz, src_ip string, threat_name string, severity int, suppressed long"


def notified(received: np.ndarray, last: int | None, held: int, quiet: int) -> tuple[list[int], list[int], int | None, int]:
    """Which arrivals notify: their places, how many were held back before each, and the state afterwards.

    ``received`` holds times in order of arrival, ``last`` the time of the last notification, ``held`` the alerts since.
    """
    places, suppressed = [], []
    for place, time in enumerate(received.tolist()):
        if last is None or time >= last + quiet:
            places.append(place)
            suppressed.append(held)
            last, held = time, 0
        else:
            held += 1
    return places, suppressed, last, held


def _per_source(quiet: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames).sort_values("ingest_seq")
        last, held = state.get if state.exists else (None, 0)
        places, suppressed, last, held = notified(rows["received_at"].to_numpy("datetime64[us]").astype("int64"), last, held, quiet)
        state.update((last, held))
        yield rows.iloc[places].assign(suppressed=suppressed)

    return run


def notifications(critical: DataFrame, quiet_minutes: int = 60) -> DataFrame:
    """The feed of a stream of critical alerts (ingest_seq, received_at, src_ip, threat_name, severity)."""
    rows = critical.select("ingest_seq", "received_at", "src_ip", "threat_name", "severity")
    return rows.groupBy("src_ip").applyInPandasWithState(
        _per_source(quiet_minutes * 60_000_000), FEED, "last long, held long", "append", GroupStateTimeout.NoTimeout
    )


def start_notifications(
    spark: SparkSession, landing: str, out: str, checkpoint: str, quiet_minutes: int = 60, max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append notifications on the alerts that land to a Parquet feed, whose own log keeps every row single across restarts."""
    stream = raw_alert_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger)
    cleaned = report_profile(stream, keep=["ingest_seq", "received_at"])
    feed = notifications(filter_critical(cleaned), quiet_minutes)
    writer = feed.writeStream.format("parquet").outputMode("append").option("path", out)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
