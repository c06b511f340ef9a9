import os
from datetime import timezone

import pytest

import run_job
from alertlake import schema as S
from alertlake.operators import report as R
from alertlake.plans import ingest
from alertlake.plans.cleaning import report_profile, search_profile
from alertlake.plans.store import normalized_rows, read_store
from alertlake.sources import workbooks
from alertlake.sources.tables import read_table

ALERT = ["doc_id", *S.RAW_FIELDS]


def _latest(spark, folder):
    """The latest arrival of each doc_id, found by sorting all arrivals one by one."""
    table = lambda name: read_table(spark, folder, name)
    arrivals = []
    for r in table("alert_store").collect():
        arrivals.append(((0, r.load_id, 0, r.load_seq), r, r.doc_id, (r.load_id, r.load_seq, None, None)))
    for r in normalized_rows(table("alert_rows")).collect():
        arrivals.append(((0, r.load_id, 1, r.ingest_seq), r, r.doc_id, (r.load_id, r.ingest_seq, None, None)))
    for r in ingest.keyed_docs(table("alert_docs")).collect():
        arrivals.append(((0, r.load_id, 2, r._body.encode()), r, r.doc_id, (r.load_id, None, None, None)))
    for name, parsed, number, time in (
        ("export_files", ingest.parse_csv_exports, "record_no", "exported_at"), ("workbook_files", ingest.parse_workbooks, "row_no", "modified_at")
    ):
        times = {r.file_name: r[time] for r in table(name).select("file_name", time).collect()}
        keyed = search_profile(parsed(spark, folder), ["file_name", number]).selectExpr("*", f"coalesce(event_id, sha2(concat(file_name, ':', {number}), 256)) AS doc_id")
        for r in keyed.collect():
            arrivals.append(((1, times[r.file_name], r.file_name.encode(), r[number]), r, r.doc_id, (None, None, r.file_name, r[number])))
    arrivals.sort(key=lambda a: a[0])
    return {doc_id: (*[row[c] for c in S.RAW_FIELDS], *rest) for _, row, doc_id, rest in arrivals}


def _delivered(spark, folder, target):
    """The tables of a folder as a delivery; files keep their names and times."""
    for name in ("alert_rows", "alert_docs"):
        read_table(spark, folder, name).write.parquet(f"{target}/{name}")
    for name, kind, time in (("export_files", "exports", "exported_at"), ("workbook_files", "workbooks", "modified_at")):
        for r in read_table(spark, folder, name).collect():
            path = f"{target}/{kind}/{r.file_name}"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as out:
                out.write(r.content.encode() if kind == "exports" else r.content)
            os.utime(path, (r[time].replace(tzinfo=timezone.utc).timestamp(),) * 2)
    with open(f"{target}/exports/no-level.csv", "w") as out:
        out.write("事件ID,,详细信息\n")


def test_a_file_without_rows_has_a_report(spark):
    files = spark.createDataFrame([("a.xlsx",)], "file_name string")
    nothing = report_profile(spark.createDataFrame([], workbooks.DECODED_SCHEMA), ["file_name"])
    got = {(r.section, r.value) for r in R.reports_per_file(files, nothing, "now").collect()}
    assert got == {("generated_at", "now"), ("total_events", "0"), ("critical_events", "0"), ("first_seen", None), ("last_seen", None)}


def test_jobs_are_listed():
    assert {"ingest-all"} <= set(run_job.INGEST) and {"report-workbooks"} <= set(run_job.CLEAN)
