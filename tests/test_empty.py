"""Every report works on an input without rows."""

from alertlake.operators import behavior as B
from alertlake.operators import report as R
from alertlake.plans.cleaning import clean_alert_rows
from alertlake.sources.tables import RAW_ROWS_SCHEMA


def test_reports_on_empty_input(spark):
    empty = clean_alert_rows(spark.createDataFrame([], RAW_ROWS_SCHEMA))
    kpis = R.dashboard_kpis(empty).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, "N/A", "N/A", "N/A", "N/A")]
    rep = {(r["section"], r["rank"]): r["value"] for r in R.threat_report(empty).collect()}
    assert rep == {("total_events", 1): "0", ("first_seen", 1): None, ("last_seen", 1): None, ("critical_events", 1): "0"}
    assert R.report_scalars(empty).first()["total_events"] == 0
    assert R.dashboard_series(empty).count() == 0
    assert B.source_sessions(empty).count() == 0
    assert B.hourly_volume_anomalies(empty).count() == 0
