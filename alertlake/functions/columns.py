"""Scalar column expressions for cleaning, labelling and display.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertlake import schema as S

_INT_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def port_or_null(c: Column | str) -> Column:
    """Port text to int: drop a trailing '.digits', allow outer spaces, int range; else NULL."""
    c = _col(c)
    return F.regexp_extract(c, _INT_TEXT, 1).try_cast("int")


def port_or_zero(c: Column | str) -> Column:
    """Report-profile port: like port_or_null but a missing or junk value becomes 0."""
    return F.coalesce(port_or_null(c), F.lit(0))


def collapse_whitespace(c: Column | str) -> Column:
    """Each run of ASCII white space becomes one space; no trim; NULL stays NULL."""
    return F.regexp_replace(_col(c), S.ASCII_SPACE_RUN, " ")


_STRICT_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_timestamp(c: Column | str) -> Column:
    """Search profile: a timestamp only for text exactly 'yyyy-MM-dd HH:mm:ss' naming a valid time."""
    c = _col(c)
    return F.when(c.rlike(_STRICT_TS), c.try_cast("timestamp_ntz"))


# y-M-d, then optionally one space or 'T' and H:mm[:ss[.fraction]].
_LENIENT_TS = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?\z"
)


def lenient_timestamp(c: Column | str) -> Column:
    """Report profile: '/' read as '-', outer spaces ignored, y-M-d [H:mm[:ss[.f]]]; else NULL.

    One regular expression checks the shape; Spark's own cast then reads the
    (already restricted) text, pads single digits and rejects impossible
    dates such as Feb 30 or hour 24. No session time zone is involved.
    """
    t = F.trim(F.translate(_col(c), "/", "-"))
    return F.when(t.rlike(_LENIENT_TS), t.try_cast("timestamp_ntz"))


def severity_value(level: Column | str) -> Column:
    """Digit after the first 'severity_' followed by a digit (case-sensitive); else NULL."""
    return F.nullif(F.regexp_extract(_col(level), r"severity_([0-9])", 1), F.lit("")).try_cast("int")


def category_label(c: Column | str) -> Column:
    """Exact lookup of the five mapped categories; anything else, or NULL, becomes 其他."""
    pairs = []
    for k, v in S.CATEGORY_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(S.OTHER_CATEGORY))


def event_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def event_hour(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a time falls in, as timestamp_ntz.

    Built from the value's own fields: ``date_trunc`` would return a zoned
    timestamp and move hours around daylight-saving changes of the session zone.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def weekday_number(ts: Column | str) -> Column:
    """Monday = 1 … Sunday = 7."""
    return F.weekday(_col(ts)) + 1


def event_weekday(ts: Column | str) -> Column:
    """Full English day name, computed without any time-zone conversion."""
    return _nth(S.WEEKDAY_NAMES, weekday_number(ts))


def weekday_label(weekday_no: Column | str) -> Column:
    """Monday = 1 … Sunday = 7 to 星期一 … 星期日."""
    return _nth(S.WEEKDAY_LABELS, _col(weekday_no))


def _nth(values: list[str], position: Column) -> Column:
    """values[position - 1] as a CASE expression; NULL position gives NULL."""
    out = F.when(position == 1, F.lit(values[0]))
    for i, v in enumerate(values[1:], start=2):
        out = out.when(position == i, F.lit(v))
    return out


def extract_ioc(details: Column | str) -> Column:
    """Group 1 of the first pattern (by priority) that occurs anywhere in the text; else NULL.

    Each pattern runs only when its fixed prefix occurs, so most texts cost a
    few substring searches instead of three regular expressions.
    """
    d = _col(details)
    found = []
    for prefix, pattern in zip(S.IOC_PREFIXES, S.IOC_PATTERNS):
        found.append(F.when(d.contains(prefix), F.nullif(F.regexp_extract(d, pattern, 1), F.lit(""))))
    return F.coalesce(*found)


def extract_ip(c: Column | str) -> Column:
    """Leftmost dotted quad in the text; NULL or no match gives 未知."""
    return F.coalesce(
        F.nullif(F.regexp_extract(_col(c), S.IPV4_PATTERN, 0), F.lit("")), F.lit(S.UNKNOWN_IP)
    )


def truncate_text(c: Column | str, n: int = 100) -> Column:
    """Longer than n code points: the first n followed by '...'; else unchanged."""
    c = _col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def minute_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm' taken from the value itself (no zone conversion)."""
    return F.substring(_col(ts).cast("string"), 1, 16)


def second_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', fractions cut off."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def endpoint(ip: Column | str, port: Column | str) -> Column:
    """'ip:port'; a missing part is left out, empty when both are missing."""
    return F.concat_ws(":", _col(ip), _col(port).cast("string"))


def severity_label(c: Column | str) -> Column:
    return F.concat(F.lit(S.SEVERITY_LABEL_PREFIX), _col(c).cast("string"))


def hour_label(c: Column | str, style: str = "range") -> Column:
    """'07:00-07:59' for the report, '07:00' for the dashboard."""
    c = _col(c)
    if style == "range":
        return F.format_string("%02d:00-%02d:59", c, c)
    return F.format_string("%02d:00", c)


def critical_tier(severity: Column | str) -> Column:
    """Among critical alerts, severity 1 is the high tier; 0 and 2 are ordinary."""
    return F.when(_col(severity) == 1, F.lit("high")).otherwise(F.lit("critical"))
