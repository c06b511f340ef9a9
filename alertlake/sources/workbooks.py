"""Spreadsheet (.xlsx) exports decoded on the executors.

Spark has no workbook source, so each file is decoded inside a
``mapInPandas`` task with the standard library (``zipfile`` and
``xml.etree``): the work is spread by file and never passes through the
driver. Only the first sheet is read; row 1 holds the Chinese headers and
each later non-empty row is one alert. Cells become text:

* shared and inline strings exactly;
* a number in a cell whose style is a date becomes 'yyyy-MM-dd HH:mm:ss',
  counting days from 1899-12-30 and rounding to the nearest second;
* other whole numbers become their digits without '.0'.

A file that cannot be opened yields no alert rows and one failure row.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake import schema as S

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_EPOCH = dt.datetime(1899, 12, 30)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
    ]
    + [T.StructField(n, T.StringType()) for n in S.RAW_FIELDS]
    + [T.StructField("error", T.StringType())]
)


def _is_date_code(code: str) -> bool:
    """A custom number format shows a date when it has date/time letters outside quotes and brackets."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", stripped, re.IGNORECASE))


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _text_of(node) -> str:
    """Concatenated text runs of a string item, leaving out phonetic runs."""
    parts = []
    for child in node:
        tag = child.tag
        if tag == _M + "t":
            parts.append(child.text or "")
        elif tag == _M + "r":
            for t in child.findall("m:t", _NS):
                parts.append(t.text or "")
    return "".join(parts)


def _number_text(raw: str, is_date: bool) -> str:
    if not is_date and raw.lstrip("+-").isdecimal():
        return str(int(raw))  # a float would change long numbers
    x = float(raw)
    if is_date:
        micros = round(x * 86400.0) * 1_000_000
        return (_EPOCH + dt.timedelta(microseconds=micros)).strftime("%Y-%m-%d %H:%M:%S")
    if x.is_integer():
        return str(int(x))
    return raw


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise KeyError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    try:
        st = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return []
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in st.findall("m:numFmts/m:numFmt", _NS)
    }
    out = []
    for xf in st.findall("m:cellXfs/m:xf", _NS):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])))
    return out


def decode_workbook(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    next_row = 1
    for row in sheet.iter(_M + "row"):
        r_no = int(row.get("r", next_row))
        next_row = r_no + 1
        cells: dict[int, str] = {}
        next_col = 1
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            col = _col_index(ref) if ref else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                value = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = "TRUE" if v.text.strip() == "1" else "FALSE"
            else:
                style = int(c.get("s", "0"))
                is_date = style < len(dates) and dates[style]
                value = _number_text(v.text, is_date)
            if value is not None:
                cells[col] = value
        rows.append((r_no, cells))
    return rows


def _decode_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = DECODED_SCHEMA.fieldNames()
    for frame in frames:
        out = []
        for name, content in zip(frame["file_name"], frame["content"]):
            try:
                rows = decode_workbook(bytes(content))
            except Exception as exc:  # any unreadable file is reported, not fatal
                failure = dict.fromkeys(cols)
                failure.update(file_name=name, error=f"{type(exc).__name__}: {exc}")
                out.append(failure)
                continue
            header_row = next((cells for r_no, cells in rows if r_no == 1), {})
            position = {S.HEADER_TO_NAME[h]: c for c, h in header_row.items() if h in S.HEADER_TO_NAME}
            for r_no, cells in rows:
                if r_no < 2 or not cells:
                    continue
                rec = {"file_name": name, "row_no": r_no, "error": None}
                for field in S.RAW_FIELDS:
                    c = position.get(field)
                    rec[field] = cells.get(c) if c is not None else None
                out.append(rec)
        if out:
            frame_out = pd.DataFrame(out, columns=cols, dtype=object)
            frame_out["row_no"] = frame_out["row_no"].astype("Int32")
            yield frame_out


def decode_files(files: DataFrame) -> DataFrame:
    """Decoded rows plus one failure row (row_no NULL, error set) per unreadable file."""
    return files.select("file_name", "content").mapInPandas(_decode_partition, DECODED_SCHEMA)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """(file_name, row_no, eleven text fields) per non-empty data row of each first sheet."""
    return decode_files(files).where(F.col("error").isNull()).drop("error")


def failed_files(files: DataFrame) -> DataFrame:
    """Files that could not be opened, with the reason."""
    return decode_files(files).where(F.col("error").isNotNull()).select("file_name", "error")


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """A folder tree of workbooks as (file_name, modified_at, content), one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(
            F.col("path").alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            "content",
        )
    )
