"""Column names, schemas and the constants that define results."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven export headers (Chinese, as sensors write them) and our names.
HEADER_TO_NAME = {
    "事件ID": "event_id",
    "发现时间": "detected_at",
    "源IP": "src_ip",
    "源端口": "src_port",
    "目的IP": "dst_ip",
    "目的端口": "dst_port",
    "应用层协议": "protocol",
    "威胁类别": "threat_category",
    "威胁名称": "threat_name",
    "威胁等级": "threat_level",
    "详细信息": "details",
}

RAW_FIELDS = list(HEADER_TO_NAME.values())

# Search-document keys, in the same order as RAW_FIELDS.
DOC_KEYS = [
    "eventId",
    "timestamp",
    "sourceIp",
    "sourcePort",
    "destinationIp",
    "destinationPort",
    "protocol",
    "threatCategory",
    "threatName",
    "threatLevel",
    "details",
]
FIELD_TO_DOC_KEY = dict(zip(RAW_FIELDS, DOC_KEYS))

# Threat category labels of the report profile: exact, case-sensitive keys.
CATEGORY_LABELS = {
    "tor-network-traffic": "匿名代理",
    "weird-behavior": "异常行为",
    "malware": "恶意软件",
    "exploit": "漏洞利用",
    "phishing": "网络钓鱼",
}
OTHER_CATEGORY = "其他"

# Weekday labels, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_LABELS = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]

UNKNOWN_IP = "未知"
NO_DETAILS = "无"
MISSING_LEVEL = "severity_0"
SEVERITY_LABEL_PREFIX = "等级 "
CRITICAL_THRESHOLD = 2

# White space as Python's str.isspace() defines it, spelled as a Java regex
# class body (the domain indicator stops at any of these).
UNICODE_SPACE = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Indicator-of-compromise patterns, highest priority first; group 1 is the value.
IOC_PATTERNS = [
    r"IOC or JA3 Fingerprint: ([^;]+)",
    r"源IP: ([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)",
    r"域名: ([^" + UNICODE_SPACE + r";]+)",
]

# The fixed text each indicator pattern starts with, in the same order.
IOC_PREFIXES = ["IOC or JA3 Fingerprint: ", "源IP: ", "域名: "]

# A dotted quad, octets unchecked, ASCII digits.
IPV4_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"

# ASCII white space runs collapsed by the search profile.
ASCII_SPACE_RUN = r"[ \t\n\r\f\x{0B}]+"

RAW_ALERT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in RAW_FIELDS]
)

STORE_COLUMNS = [
    "doc_id",
    "event_id",
    "detected_at",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "protocol",
    "threat_category",
    "threat_name",
    "threat_level",
    "details",
    "event_date",
    "load_id",
    "load_seq",
]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("detected_at", T.TimestampNTZType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("threat_category", T.StringType()),
        T.StructField("threat_name", T.StringType()),
        T.StructField("threat_level", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

# Fields a search-profile alert carries (the store minus keys and load order).
SEARCH_FIELDS = RAW_FIELDS

CLEANED_COLUMNS = RAW_FIELDS + ["severity", "event_date", "hour", "weekday", "ioc"]

CLEANED_TYPES = """event_id string, detected_at timestamp_ntz, src_ip string, src_port int, dst_ip string, dst_port int,
    protocol string, threat_category string, threat_name string, threat_level string, details string,
    severity int, event_date date, hour int, weekday string, ioc string"""
