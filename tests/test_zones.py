"""Results do not depend on the session time zone: times are wall-clock."""

import pytest

from alertlake.plans import analysis, cleaning, report, store
from tests.conftest import data_dir
from tests.oracle import assert_same

JOBS = [
    (report.cleaned_alerts, cleaning.CLEANED_ALERTS_SQL),
    (report.hourly_trend, report.HOURLY_TREND_SQL),
    (report.weekday_hour_heatmap, report.WEEKDAY_HOUR_HEATMAP_SQL),
    (report.dashboard_kpis, report.DASHBOARD_KPIS_SQL),
    (analysis.port_scan_suspects, analysis.PORT_SCAN_SUSPECTS_SQL),
    (analysis.hourly_volume_anomalies, analysis.HOURLY_VOLUME_ANOMALIES_SQL),
    (analysis.source_sessions, analysis.SOURCE_SESSIONS_SQL),
    (analysis.late_arrival_summary, analysis.LATE_ARRIVAL_SUMMARY_SQL),
    (store.search_time_range, store.SEARCH_TIME_RANGE_SQL),
    (store.search_requests_batch, store.SEARCH_REQUESTS_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_result_in_a_daylight_saving_zone(spark, job, sql):
    d = data_dir("odd")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, d), sql, d)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
