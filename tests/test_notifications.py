import random
from datetime import datetime, timedelta

import pytest

from alertlake.sources.tables import RAW_ROWS_SCHEMA
from alertlake.streaming.notifications import start_notifications

START = datetime(2025, 3, 1)


def _alerts(rng, n=400):
    """Made-up alerts of a few sources, one of them very busy; some arrive with an earlier clock than the one before."""
    minute = 0
    for seq in range(n):
        minute += rng.choice([0, 1, 5, 30, -20])
        source = rng.choice(["10.0.0.1", "10.0.0.1", "gw(10.0.0.2)", "none", None])
        yield {"ingest_seq": seq, "load_id": seq // 50, "received_at": START + timedelta(minutes=minute), "src_ip": source,
               "threat_name": f"n{seq}", "threat_level": rng.choice(["severity_1", "severity_4", None])}


def _expected(alerts):
    last, held, feed = {}, {}, []
    for a in alerts:
        if a["threat_level"] == "severity_4":
            continue
        source = {"10.0.0.1": "10.0.0.1", "gw(10.0.0.2)": "10.0.0.2"}.get(a["src_ip"], "未知")
        if source in last and a["received_at"] < last[source] + timedelta(minutes=60):
            held[source] += 1
            continue
        feed.append((a["ingest_seq"], a["received_at"], source, a["threat_name"], 1 if a["threat_level"] else 0, held.get(source, 0)))
        last[source], held[source] = a["received_at"], 0
    return feed


@pytest.mark.parametrize("loads_per_trigger", [1, 3])
def test_feed_is_the_same_for_any_trigger_and_restart(spark, scratch_dir, loads_per_trigger):
    alerts = list(_alerts(random.Random(6)))
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "out", "checkpoint"))
    spark.createDataFrame([], RAW_ROWS_SCHEMA).write.parquet(landing)
    for part in (alerts[:200], alerts[200:]):  # the second part lands after a stop
        for load in range(part[0]["load_id"], part[-1]["load_id"] + 1):
            rows = [tuple(a.get(c) for c in RAW_ROWS_SCHEMA.fieldNames()) for a in reversed(part) if a["load_id"] == load]
            spark.createDataFrame(rows, RAW_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # nothing new the second time
            start_notifications(spark, landing, out, checkpoint, max_files_per_trigger=loads_per_trigger).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == _expected(alerts)
