import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlake.functions import columns as C
from alertlake.functions.tokens import name_tokens


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_collapse_whitespace(spark):
    assert _apply(spark, C.collapse_whitespace, [" a\r\n\tb ", "a　b", None]) == [" a b ", "a　b", None]


def test_ports(spark):
    values = ["80.0", "n/a", "1e3", "70000", " 443", "-1", "", None, "3000000000"]
    assert _apply(spark, C.port_or_null, values) == [80, None, None, 70000, 443, -1, None, None, None]
    assert _apply(spark, C.port_or_zero, values) == [80, 0, 0, 70000, 443, -1, 0, 0, 0]


def test_strict_timestamp(spark):
    got = _apply(spark, C.strict_timestamp, ["2024-02-30 01:02:03", "2024/1/1 7:05", "2024-03-10 02:30:00", None])
    assert got == [None, None, dt.datetime(2024, 3, 10, 2, 30), None]


def test_lenient_timestamp(spark):
    values = [
        "2024/1/1 7:05",
        "not-a-time",
        " 2025-03-01T12:00:00.5 ",
        "2025-03-01  12:00:00",
        "2025-02-30 01:00:00",
        "2025-03-01",
        "",
        "2025-03-01 24:00",
    ]
    assert _apply(spark, C.lenient_timestamp, values) == [
        dt.datetime(2024, 1, 1, 7, 5),
        None,
        dt.datetime(2025, 3, 1, 12, 0, 0, 500000),
        None,
        None,
        dt.datetime(2025, 3, 1),
        None,
        None,
    ]


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _apply(spark, C.lenient_timestamp, ["2024-03-10 02:30:00"]) == [dt.datetime(2024, 3, 10, 2, 30)]
        assert _apply(spark, C.strict_timestamp, ["2024-03-10 02:30:00"]) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_severity(spark):
    values = ["severity_10", "high", "SEVERITY_3", "xx severity_4 severity_2", "severity_", None]
    assert _apply(spark, C.severity_value, values) == [1, None, None, 4, None, None]


def test_category(spark):
    assert _apply(spark, C.category_label, ["malware", "Malware", None, " exploit", "phishing"]) == [
        "恶意软件", "其他", "其他", "其他", "网络钓鱼",
    ]


def test_ioc_priority_and_patterns(spark):
    values = [
        "域名: a.example; IOC or JA3 Fingerprint: ab cd ; x",
        "域名: a.example 源IP: 192.0.2.1",
        "域名: a.example　x",
        "域名：a.example",
        "IOC or JA3 Fingerprint: line1\nline2",
        None,
    ]
    assert _apply(spark, C.extract_ioc, values) == [
        "ab cd ", "192.0.2.1", "a.example", None, "line1\nline2", None,
    ]


def test_ip_extraction(spark):
    values = ["gw(192.0.2.1):80", "1234.5.6.7890", "fe80::1", None, " [10.0.0.1] "]
    assert _apply(spark, C.extract_ip, values) == ["192.0.2.1", "234.5.6.789", "未知", "未知", "10.0.0.1"]


def test_truncate_counts_code_points(spark):
    values = ["长" * 100, "长" * 101, None]
    assert _apply(spark, C.truncate_text, values) == ["长" * 100, "长" * 100 + "...", None]


def test_weekday_and_labels(spark):
    ts = [dt.datetime(2025, 3, 3, 7, 0), dt.datetime(2025, 3, 9, 23, 0), None]
    assert _apply(spark, C.event_weekday, ts, "timestamp_ntz") == ["Monday", "Sunday", None]
    assert _apply(spark, C.weekday_number, ts, "timestamp_ntz") == [1, 7, None]
    assert _apply(spark, C.weekday_label, [1, 7, None], "int") == ["星期一", "星期日", None]
    assert _apply(spark, C.hour_label, [7, 23], "int") == ["07:00-07:59", "23:00-23:59"]
    assert _apply(spark, lambda c: C.hour_label(c, "clock"), [7], "int") == ["07:00"]


def test_endpoint(spark):
    df = spark.createDataFrame([("1.2.3.4", 80), ("1.2.3.4", None), (None, 80), (None, None)], "ip string, p int")
    assert [r[0] for r in df.select(C.endpoint("ip", "p")).collect()] == ["1.2.3.4:80", "1.2.3.4", "80", ""]


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("Nightjar beacon check-in v3", ["nightjar", "beacon", "check", "in", "v3"]),
        ("恶意文件下载-08", ["恶", "意", "文", "件", "下", "载", "08"]),
        ("NIGHTJAR Beacon", ["nightjar", "beacon"]),
    ],
)
def test_tokens(spark, text, tokens):
    assert _apply(spark, name_tokens, [text]) == [tokens]
