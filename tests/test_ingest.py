"""Store loads from CSV exports and JSON documents against plain-Python versions."""

import datetime as dt
import hashlib
import re

import duckdb
import pytest

from alertlake import schema as S
from alertlake.plans import ingest
from tests.conftest import data_dir
from tests.test_sources import _python_csv_records, _python_doc

_STRICT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", re.ASCII)
_PORT = re.compile(r"^\s*([+-]?\d+)(?:\.\d+)?\s*$", re.ASCII)
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def _strict_ts(v):
    if v is None or not _STRICT.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _port(v):
    m = _PORT.match(v) if v is not None else None
    if not m:
        return None
    i = int(m.group(1))
    return i if -(2**31) <= i < 2**31 else None


def _collapse(v):
    return _SPACE.sub(" ", v) if v is not None else None


def _store_rows(d):
    cols = ", ".join(S.STORE_COLUMNS)
    return duckdb.sql(f"SELECT {cols} FROM '{d}/alert_store.parquet'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_csv_store_load_matches_python(spark, scale):
    d = data_dir(scale)
    files = duckdb.sql(f"SELECT file_name, content, exported_at FROM '{d}/export_files.parquet'").fetchall()
    exported = {f: t for f, _, t in files}
    best = {}
    for r in _python_csv_records([(f, c) for f, c, _ in files]):
        doc_id = r["event_id"] or hashlib.sha256(f"{r['file_name']}:{r['record_no']}".encode()).hexdigest()
        ts = _strict_ts(r["detected_at"])
        row = (
            doc_id, r["event_id"], ts, r["src_ip"], _port(r["src_port"]), r["dst_ip"], _port(r["dst_port"]),
            r["protocol"], r["threat_category"], r["threat_name"], r["threat_level"], _collapse(r["details"]),
            ts.date() if ts else None, None, r["file_name"], r["record_no"],
        )
        order = (exported[r["file_name"]], r["file_name"], r["record_no"])
        if doc_id not in best or order > best[doc_id][0]:
            best[doc_id] = (order, row)
    expected = {k: v[1] for k, v in best.items()}
    for row in _store_rows(d):
        if row[0] not in expected:
            expected[row[0]] = tuple(row[:-1]) + (None, None)
    got = {r[0]: tuple(r) for r in ingest.ingest_csv_exports(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_json_store_load_matches_python(spark, scale):
    d = data_dir(scale)
    docs = duckdb.sql(f"SELECT load_id, body FROM '{d}/alert_docs.parquet'").fetchall()
    best = {}
    for load_id, body in docs:
        p = _python_doc(load_id, body)
        if p is None:
            continue
        fields = list(p[1:])
        doc_id = fields[0] if fields[0] is not None else hashlib.sha256(body.encode("utf-8")).hexdigest()
        fields[-1] = _collapse(fields[-1])
        ts = fields[1]
        row = (doc_id, *fields, ts.date() if ts else None, load_id, None)
        order = (load_id, body)
        if doc_id not in best or order > best[doc_id][0]:
            best[doc_id] = (order, row)
    expected = {k: v[1] for k, v in best.items()}
    for row in _store_rows(d):
        if row[0] not in expected:
            expected[row[0]] = tuple(row)
    got = {r[0]: tuple(r) for r in ingest.ingest_json_docs(spark, d).collect()}
    assert got == expected


def test_csv_folder_load_reads_headers_by_name(spark, scratch_dir):
    """Two made-up export files with different column orders, a BOM and CR LF."""
    import os

    headers = list(S.HEADER_TO_NAME)
    folder = os.path.join(scratch_dir, "exports", "sensor-01")
    os.makedirs(folder)
    row_a = ["E1", "2025-03-01 10:00:00", "10.0.0.1", "80", "10.0.0.2", "443", "TLS", "malware", "x", "severity_1", "a  b"]
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿" + ",".join(headers) + "\r\n" + ",".join(row_a) + "\r\n")
    rev = list(reversed(headers))
    row_b = dict(zip(headers, ["E2", "2025-03-02 11:00:00", "10.0.0.3", "n/a", "10.0.0.4", "53", "DNS", "", "y", "high", "c"]))
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(rev[:-1]) + "\n" + ",".join(row_b[h] for h in rev[:-1]) + "\n")
    store_path = os.path.join(scratch_dir, "store")
    spark.createDataFrame([], S.STORE_SCHEMA).write.parquet(store_path)
    snapshot, report = ingest.ingest_csv_folder(spark, os.path.join(scratch_dir, "exports"), store_path,
                                                os.path.join(scratch_dir, "out"))
    rows = {r["doc_id"]: r for r in spark.read.parquet(snapshot).collect()}
    assert rows["E1"]["details"] == "a b" and rows["E1"]["src_port"] == 80
    assert rows["E1"]["detected_at"] == dt.datetime(2025, 3, 1, 10, 0)
    # b.csv has no event id column, so its record is keyed by file and record number.
    keyless = [r for r in rows.values() if r["src_ip"] == "10.0.0.3"][0]
    assert keyless["event_id"] is None and keyless["src_port"] is None and keyless["threat_category"] is None
    assert keyless["doc_id"] == hashlib.sha256(f"{keyless['source_file']}:1".encode()).hexdigest()
    missing = spark.read.parquet(report).collect()
    assert len(missing) == 1 and missing[0]["missing_headers"] == [headers[0]]
    assert missing[0]["file_name"].endswith("b.csv")
