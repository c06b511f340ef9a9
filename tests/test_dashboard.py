import random
from collections import Counter
from datetime import datetime

import pytest

from alertlake.sources.tables import RAW_ROWS_SCHEMA
from alertlake.streaming import dashboard as D
from alertlake.streaming.store import LAYER_SCHEMA


class _DiesOnce(D.DashboardBatchWriter):
    """Stops in the second batch, once its counts and its part of the store are written."""

    def write_commit(self, batch, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped")
        super().write_commit(batch, batch_id)


def _alerts(rng):
    """Made-up alerts; most ids come again with other values."""
    return [
        {"ingest_seq": i, "load_id": 1 + i // 40, "received_at": datetime(2025, 3, 1), "event_id": f"e{rng.randint(0, 60)}",
         "detected_at": f"2025-03-01 {rng.randint(0, 23):02d}:10:00", "src_ip": f"10.0.0.{rng.randint(1, 15)}", "protocol": rng.choice(["TCP", "UDP", None]),
         "threat_level": rng.choice(["severity_1", "severity_3", "severity_4", "odd", None])}
        for i in range(240)
    ]


def _expected(alerts):
    """Figures over the last row of each id, counted one by one."""
    rows = list({a["event_id"]: a for a in alerts}.values())
    level = lambda a: {"odd": None, None: 0}.get(a["threat_level"], a["threat_level"] and int(a["threat_level"][-1:], 36))
    found = {("total_events", 1, None, len(rows)), ("critical_events", 1, None, sum(level(a) is not None and level(a) <= 2 for a in rows))}
    severities = Counter(level(a) for a in rows if level(a) is not None)
    found |= {("severity", i, f"等级 {s}", severities[s]) for i, s in enumerate(sorted(severities), 1)}
    sources = sorted(Counter(a["src_ip"] for a in rows).items(), key=lambda x: (-x[1], x[0]))[:10]
    found |= {("top_sources", i, s, n) for i, (s, n) in enumerate(sources, 1)}
    hours = Counter(a["detected_at"][11:13] for a in rows)
    found |= {("hourly", i, f"{h}:00", hours[h]) for i, h in enumerate(sorted(hours), 1)}
    levels = {p: [level(a) for a in rows if a["protocol"] == p and level(a) is not None] for p in ("TCP", "UDP")}
    means = sorted(((-sum(x) / len(x), p) for p, x in levels.items() if x))
    return found | {("protocol_risk", i, p, -m) for i, (m, p) in enumerate(means, 1)}


@pytest.mark.parametrize("loads_per_trigger", [1, 4])
def test_figures_count_latest_versions_for_any_trigger_and_restart(spark, scratch_dir, loads_per_trigger):
    alerts = _alerts(random.Random(3))
    landing, initial, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "initial", "out", "checkpoint"))
    spark.createDataFrame([], LAYER_SCHEMA).write.parquet(initial)
    assert {r.value for r in D.current_figures(spark, out, initial).collect()} == {0.0}
    for load in range(1, 7):
        rows = [tuple(a.get(c) for c in RAW_ROWS_SCHEMA.fieldNames()) for a in alerts if a["load_id"] == load]
        spark.createDataFrame(rows, RAW_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="stopped"):
        D.start_store_stream(spark, landing, initial, out, checkpoint, loads_per_trigger, writer=_DiesOnce(initial, out)).awaitTermination()
    D.start_dashboard(spark, landing, initial, out, checkpoint, loads_per_trigger).awaitTermination()
    assert set(map(tuple, D.current_figures(spark, out, initial).collect())) == _expected(alerts)
