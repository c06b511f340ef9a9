from alertlake.plans import incremental
from alertlake.sinks.snapshots import committed_versions
from alertlake.sources.tables import RAW_ROWS_SCHEMA, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_incremental_counts_equal_full_count(spark):
    d = data_dir("sf0.01")
    assert_same(incremental.incremental_daily_counts(spark, d), incremental.INCREMENTAL_DAILY_COUNTS_SQL, d)


def test_rerun_after_completion_applies_nothing(spark, scratch_dir):
    d = data_dir("odd")
    rows = table_path(d, "alert_rows")
    root = scratch_dir + "/state"
    first = incremental.apply_pending_loads(spark, rows, root, max_loads=1)
    assert first >= 1
    assert incremental.apply_pending_loads(spark, rows, root) == 0
    loads = sorted(r[0] for r in incremental.applied_loads(spark, root).collect())
    assert len(loads) == len(set(loads)) == first
    assert_same(incremental.daily_counts(spark, root), incremental.INCREMENTAL_DAILY_COUNTS_SQL, d)


def test_a_long_backlog_takes_few_steps(spark, scratch_dir, monkeypatch):
    row = {"detected_at": "2025-03-01 10:00:00", "threat_level": "severity_3"}
    rows = [tuple({"ingest_seq": i, "load_id": i // 2, **row}.get(c) for c in RAW_ROWS_SCHEMA.fieldNames()) for i in range(160)]
    spark.createDataFrame(rows, RAW_ROWS_SCHEMA).write.parquet(table_path(scratch_dir, "alert_rows"))
    monkeypatch.setattr(incremental, "run_dir", lambda *_: f"{scratch_dir}/state")
    assert [r.events for r in incremental.incremental_daily_counts(spark, scratch_dir).collect()] == [160]
    assert len(committed_versions(spark, f"{scratch_dir}/state")) == 5  # of 5, 10, 20, 40 and the last 5 of 80 loads
