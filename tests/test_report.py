import pytest

from alertlake.plans import cleaning, report
from tests.conftest import data_dir
from tests.oracle import assert_same

REPORTS = [
    "report_scalars",
    "severity_distribution",
    "severity_share",
    "protocol_stats",
    "protocol_risk",
    "hourly_trend",
    "weekday_trend",
    "top_sources",
    "top_destinations",
    "top_critical_threats",
    "top_talker_pairs",
    "daily_severity_counts",
    "weekday_hour_heatmap",
    "category_protocol_rollup",
    "daily_top_threats",
    "critical_tier_counts",
    "critical_events",
    "dashboard_kpis",
    "dashboard_series",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    df = getattr(report, name)(spark, d)
    sql = getattr(report, name.upper() + "_SQL")
    assert_same(df, sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_rows_match_reference_sql(spark, scale):
    d = data_dir(scale)
    df = report.cleaned_alerts(spark, d)
    assert_same(df, cleaning.CLEANED_ALERTS_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threat_report_csv_round_trip(spark, scale):
    d = data_dir(scale)
    assert_same(report.threat_report(spark, d), report.THREAT_REPORT_SQL, d)


def test_single_figures_agree_with_scalars(spark):
    from alertlake.operators import report as R

    df = report.cleaned_alerts(spark, data_dir("odd"))
    scalars = R.report_scalars(df).first()
    stats = R.threat_statistics(df)
    assert stats["total_events"].first()[0] == scalars["total_events"]
    assert tuple(stats["time_span"].first()) == (scalars["first_seen"], scalars["last_seen"])
    assert tuple(stats["distinct_ips"].first()) == (scalars["distinct_sources"], scalars["distinct_destinations"])
    assert stats["critical_events"].first()[0] == scalars["critical_events"]
    kpis = R.dashboard_kpis(df).first()
    assert R.top_source(df).first()[0] == kpis["top_source"]
    assert R.most_common_threat(df).first()[0] == kpis["top_threat"]


def test_cleaned_csv_keeps_export_headers(spark, scratch_dir):
    from alertlake.sinks.tables import write_csv_with_headers

    df = report.cleaned_alerts(spark, data_dir("sf0.001"))
    path = write_csv_with_headers(df, scratch_dir + "/csv")
    header = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    assert header[:3] == ["ingest_seq", "事件ID", "发现时间"]
    assert "severity" in header
