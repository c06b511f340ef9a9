"""Column-level functions: each takes and returns a Spark Column."""

from alertlake.functions.columns import (
    category_label,
    collapse_whitespace,
    critical_tier,
    endpoint,
    event_date,
    event_hour,
    event_weekday,
    extract_ioc,
    extract_ip,
    hour_label,
    hour_start,
    lenient_timestamp,
    minute_text,
    port_or_null,
    port_or_zero,
    second_text,
    severity_label,
    severity_value,
    strict_timestamp,
    truncate_text,
    weekday_label,
    weekday_number,
)
from alertlake.functions.tokens import name_tokens

__all__ = [
    "category_label",
    "collapse_whitespace",
    "critical_tier",
    "endpoint",
    "event_date",
    "event_hour",
    "event_weekday",
    "extract_ioc",
    "extract_ip",
    "hour_label",
    "hour_start",
    "lenient_timestamp",
    "minute_text",
    "port_or_null",
    "port_or_zero",
    "second_text",
    "severity_label",
    "severity_value",
    "strict_timestamp",
    "truncate_text",
    "weekday_label",
    "weekday_number",
    "name_tokens",
]
