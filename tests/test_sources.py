import csv
import io
import json
import re
import zipfile

import duckdb
import pytest

from alertlake import schema as S
from alertlake.plans import ingest
from alertlake.sources import csv_exports, json_docs, workbooks
from tests.conftest import data_dir


def _python_csv_records(files):
    out = []
    for name, content in files:
        text = content[1:] if content.startswith("﻿") else content
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        header = records[0]
        for no, rec in enumerate(records[1:], start=1):
            row = {"file_name": name, "record_no": no}
            for h, n in S.HEADER_TO_NAME.items():
                v = rec[header.index(h)] if h in header and header.index(h) < len(rec) else None
                row[n] = v if v != "" else None
            row["_fields"], row["_expected"] = len(rec), len(header)
            out.append(row)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_csv_split_matches_python_csv_reader(spark, scale):
    d = data_dir(scale)
    files = duckdb.sql(f"SELECT file_name, content FROM '{d}/export_files.parquet'").fetchall()
    expected = _python_csv_records(files)
    got = [r.asDict() for r in ingest.parse_csv_exports(spark, d).collect()]
    def key(r):
        return (r["file_name"], r["record_no"])

    exp = {key(r): {k: v for k, v in r.items() if not k.startswith("_")} for r in expected}
    assert {key(r): r for r in got} == exp
    short = {key(r): (r["_fields"], r["_expected"]) for r in expected if r["_fields"] < r["_expected"]}
    got_short = {(r[0], r[1]): (r[2], r[3]) for r in ingest.csv_malformed_records(spark, d).collect()}
    assert got_short == short


def test_csv_quotes_bom_and_crlf(spark):
    # Made-up export text for the test.
    header = ",".join(S.HEADER_TO_NAME)
    text = "﻿" + header + ",备注\r\n" + '1,2024-01-01 00:00:00,"gw(1.2.3.4)",80,5.6.7.8,443,TLS,malware,"a ""b"", c",severity_2,"line1\r\nline2",x\r\n\r\n2,,,,,,,,,,\n'
    files = spark.createDataFrame([("f.csv", text)], "file_name string, content string")
    rows = [r.asDict() for r in csv_exports.parse_exports(files).orderBy("record_no").collect()]
    assert len(rows) == 2
    assert rows[0]["threat_name"] == 'a "b", c'
    assert rows[0]["details"] == "line1\r\nline2"
    assert rows[0]["src_ip"] == "gw(1.2.3.4)"
    assert rows[1]["event_id"] == "2" and rows[1]["details"] is None
    assert csv_exports.files_missing_headers(files).count() == 0


_DOC_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
_PORT = re.compile(r"^\s*([+-]?\d+)(?:\.\d+)?\s*$", re.ASCII)


def _python_doc(load_id, body):
    import datetime as dt

    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None

    def text(k):
        v = obj.get(k)
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else str(v)

    def port(k):
        v = obj.get(k)
        if isinstance(v, int) and not isinstance(v, bool):
            return v if -(2**31) <= v < 2**31 else None
        if isinstance(v, str):
            m = _PORT.match(v)
            if m:
                i = int(m.group(1))
                return i if -(2**31) <= i < 2**31 else None
        return None

    def ts(k):
        v = obj.get(k)
        if not isinstance(v, str):
            return None
        m = _DOC_TS.match(v)
        if not m:
            return None
        frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
        try:
            return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}")
        except ValueError:
            return None

    row = [load_id]
    for name, key in S.FIELD_TO_DOC_KEY.items():
        if name == "detected_at":
            row.append(ts(key))
        elif name in ("src_port", "dst_port"):
            row.append(port(key))
        else:
            row.append(text(key))
    return tuple(row)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_json_docs_match_python_parser(spark, scale):
    d = data_dir(scale)
    docs = duckdb.sql(f"SELECT load_id, body FROM '{d}/alert_docs.parquet'").fetchall()
    parsed = [_python_doc(l, b) for l, b in docs]
    expected = sorted((p for p in parsed if p is not None), key=repr)
    got = sorted((tuple(r) for r in ingest.parse_search_docs(spark, d).collect()), key=repr)
    assert got == expected
    rejected = sorted(((l, b) for (l, b), p in zip(docs, parsed) if p is None), key=repr)
    got_rejected = sorted((tuple(r) for r in ingest.rejected_search_docs(spark, d).collect()), key=repr)
    assert got_rejected == rejected


def test_json_edge_bodies(spark):
    # Made-up document bodies for the test.
    bodies = [
        '{"eventId": 12, "sourcePort": "80.0", "destinationPort": 70000, "timestamp": "2025-03-01T07:05:00.120+08:00"}',
        '{"eventId": null, "sourcePort": 1e3, "timestamp": "2025-02-30 01:02:03"}',
        "[]",
        "null",
        "",
        "<html>502</html>",
        '{"eventId": "0001", "det',
    ]
    docs = spark.createDataFrame([(1, b) for b in bodies], "load_id bigint, body string")
    good = json_docs.parse_search_docs(docs).orderBy("event_id").collect()
    assert len(good) == 2
    first = [r for r in good if r["event_id"] == "12"][0]
    assert first["src_port"] == 80 and first["dst_port"] == 70000
    assert str(first["detected_at"]) == "2025-03-01 07:05:00.120000"
    second = [r for r in good if r["event_id"] is None][0]
    assert second["src_port"] is None and second["detected_at"] is None
    assert json_docs.rejected_docs(docs).count() == 5


def _xlsx(rows, shared, date_style_cells):
    """A minimal workbook: shared strings, inline strings, numbers and a date style."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_rows = []
    for r_no, cells in rows:
        cs = []
        for ref, kind, value in cells:
            style = ' s="1"' if ref in date_style_cells else ""
            if kind == "s":
                cs.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
            elif kind == "inline":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}"{style}><v>{value}</v></c>')
        sheet_rows.append(f'<row r="{r_no}">{"".join(cs)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_cells_to_text(spark):
    headers = list(S.HEADER_TO_NAME)
    cols = "ABCDEFGHIJK"
    header_row = (1, [(f"{c}1", "s", i) for i, c in enumerate(cols)])
    shared = headers + ["Trojan beacon"]
    data_rows = [
        (2, [("A2", "inline", "E1"), ("B2", "n", "45658.5"), ("D2", "n", "443"), ("I2", "s", 11)]),
        (4, [("A4", "inline", "E2"), ("B4", "inline", "2025/1/2 7:05")]),
        (5, []),
    ]
    content = _xlsx([header_row] + data_rows, shared, {"B2"})
    files = spark.createDataFrame(
        [("a.xlsx", content), ("broken.xlsx", b"not a zip")], "file_name string, content binary"
    )
    rows = {r["row_no"]: r.asDict() for r in workbooks.parse_workbooks(files).collect()}
    assert set(rows) == {2, 4}
    assert rows[2]["detected_at"] == "2025-01-01 12:00:00"
    assert rows[2]["src_port"] == "443" and rows[2]["threat_name"] == "Trojan beacon"
    assert rows[2]["src_ip"] is None
    assert rows[4]["detected_at"] == "2025/1/2 7:05"
    failed = workbooks.failed_files(files).collect()
    assert [r["file_name"] for r in failed] == ["broken.xlsx"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_workbooks_keeps_every_data_row(spark, scale):
    d = data_dir(scale)
    parsed = ingest.parse_workbooks(spark, d)
    cleaned = ingest.clean_workbooks(spark, d)
    assert cleaned.count() == parsed.count() > 0
    assert cleaned.columns == ingest.WORKBOOK_COLUMNS


def test_workbook_folder_clean_writes_table_and_failures(spark, scratch_dir):
    import os

    headers = list(S.HEADER_TO_NAME)
    cols = "ABCDEFGHIJK"
    content = _xlsx(
        [(1, [(f"{c}1", "s", i) for i, c in enumerate(cols)]),
         (2, [("A2", "inline", "E9"), ("B2", "n", "45658.25"), ("J2", "inline", "severity_2")])],
        headers, {"B2"},
    )
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "ok.xlsx"), "wb") as fh:
        fh.write(content)
    with open(os.path.join(folder, "bad.xlsx"), "wb") as fh:
        fh.write(b"made-up broken workbook")
    out, failed = ingest.clean_workbook_folder(spark, folder, os.path.join(scratch_dir, "clean"))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["severity"] == 2 and rows[0]["hour"] == 6
    assert [r["file_name"].endswith("bad.xlsx") for r in spark.read.parquet(failed).collect()] == [True]


def test_the_time_of_a_document_is_matched_once(spark):
    """Each further match of the pattern would read the member again, for every document."""
    times = {
        "2025-04-01T12:30:00.250+08:00": "2025-04-01 12:30:00.25", "2025-04-01 12:30:00Z": "2025-04-01 12:30:00", "2025-04-01T12:30:00": "2025-04-01 12:30:00",
        "2025-04-31T12:30:00": None, "2025-04-01": None, "2025-04-01T12:30:00+08": None, "": None,
    }
    key = S.FIELD_TO_DOC_KEY["detected_at"]
    docs = spark.createDataFrame([(t, json.dumps({key: t})) for t in times], "given string, body string")
    parsed = json_docs.parse_docs(docs, keep=["given"]).selectExpr("given", "string(detected_at) AS time")
    assert {r.given: r.time for r in parsed.collect()} == times
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("[0-9]{4}-") == 1
