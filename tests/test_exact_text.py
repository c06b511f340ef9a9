"""Readers and writers keep every character; expected rows are written out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from alertlake.functions import columns as C
from alertlake.operators.behavior import hourly_volume_anomalies
from alertlake.sinks.reports import REPORT_SCHEMA, read_report_csv, write_report_csv
from alertlake.sources.csv_exports import _unquote_expr, split_records
from alertlake.sources.json_docs import is_json_object
from alertlake.sources.workbooks import _number_text


def test_csv_fields_keep_quotes_returns_and_cut_off_text(spark):
    # Deliberately broken records, made up for the test.
    text = 'h1,h2\n5" gun,a\rb\r\n"q ""x"", y"tail,"two\nlines"\n\n,"cut off, here'
    rows = split_records(spark.createDataFrame([("f", text)], "file_name string, content string"))
    got = rows.orderBy("record_no").select(F.transform("fields", _unquote_expr).alias("f")).collect()
    assert [r.f for r in got] == [['5" gun', "a\rb"], ['q "x", ytail', "two\nlines"], [None, "cut off, here"]]


def test_only_whole_json_objects_count(spark):
    bodies = {'{"a":1}\n': True, '{"a":1} {"b":2}': False, '{"a":1} x}': False, "[]": False, "null": False, "": False, '{"a":': False, " {} ": True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_json_object("body").alias("ok")).collect()} == bodies


def test_times_end_with_the_text(spark):
    rows = spark.createDataFrame([("2025-03-01 12:00:00\n",), ("2025-03-01 12:00:00",)], "t string")
    got = [r[0] for r in rows.select(C.strict_timestamp("t")).collect()]
    assert got == [None, dt.datetime(2025, 3, 1, 12)]


def test_report_labels_and_long_numbers_stay_exact(spark, scratch_dir):
    rows = [("s", 1, " padded name ", "1")]
    write_report_csv(spark.createDataFrame(rows, REPORT_SCHEMA), f"{scratch_dir}/r")
    assert [tuple(r) for r in read_report_csv(spark, f"{scratch_dir}/r").collect()] == rows
    assert _number_text("20250301000000123", False) == "20250301000000123"
    assert _number_text("80.0", False) == "80"


def test_one_wrong_year_does_not_stop_hourly_anomalies(spark):
    times = [dt.datetime(25, 3, 1, 5)] + [dt.datetime(2025, 3, 1, 5)] * 50
    rows = spark.createDataFrame([(t,) for t in times], "detected_at timestamp_ntz").withColumn("event_date", F.to_date("detected_at"))
    # Over two thousand years of empty hours, both hours with alerts stand out.
    assert {(r.window_start, r.events) for r in hourly_volume_anomalies(rows).collect()} == {(times[0], 1), (times[1], 50)}
