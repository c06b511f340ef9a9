import pytest

from alertlake.plans import analysis
from tests.conftest import data_dir
from tests.oracle import assert_same

ORACLE = [
    "column_quality_profile",
    "conflicting_event_ids",
    "exact_duplicate_alerts",
    "unparsed_threat_levels",
    "late_arrival_summary",
    "quarantine_bad_rows",
    "source_profiles",
    "port_scan_suspects",
    "scanner_campaigns",
    "destination_exposure",
    "new_sources_daily",
    "repeat_offender_sources",
    "ioc_summary",
    "daily_ioc_spread",
    "source_sessions",
    "hourly_volume_anomalies",
    "signature_trend_changes",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE)
def test_analysis_job_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    df = getattr(analysis, name)(spark, d)
    assert_same(df, getattr(analysis, name.upper() + "_SQL"), d)
