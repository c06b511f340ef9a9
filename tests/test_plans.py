"""Plan properties: no Python in the hot paths, pruning and top-k shapes."""

import contextlib
import io

from alertlake.plans import report, store
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_and_reports_run_without_python(spark):
    d = data_dir("sf0.001")
    for df in (report.cleaned_alerts(spark, d), report.dashboard_series(spark, d), report.protocol_stats(spark, d)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_sources_is_a_partial_top_k_reading_one_column(spark):
    plan = _plan(report.top_sources(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<src_ip:string>" in plan


def test_time_range_search_pushes_bounds_to_the_scan(spark):
    plan = _plan(store.search_time_range(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(detected_at), GreaterThanOrEqual(detected_at" in plan


def test_store_merge_thins_repeats_before_the_shuffle(spark, scratch_dir):
    from alertlake.operators import store as ST
    from alertlake.plans.store import normalized_rows, read_store
    from alertlake.sources.tables import read_path

    d = data_dir("sf0.001")
    merged = ST.merge_latest(
        read_store(spark, d + "/alert_store.parquet"),
        ST.to_store_rows(normalized_rows(read_path(spark, d + "/alert_rows.parquet", "alert_rows"))),
    )
    assert "WindowGroupLimit" in _plan(merged)
