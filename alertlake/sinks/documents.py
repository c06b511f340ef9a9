"""Search documents: one JSON object per alert with the document field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S


def iso_with_offset(ts: Column | str, offset: str = "+08:00") -> Column:
    """Wall-clock time as 'yyyy-MM-ddTHH:mm:ss.SSS' plus a fixed offset, never shifted."""
    t = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    millis = F.substring(F.concat(F.substring(t, 21, 6), F.lit("000")), 1, 3)
    return F.concat(F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 8), F.lit("."), millis, F.lit(offset))


def to_json_docs(store: DataFrame, offset: str = "+08:00") -> DataFrame:
    """(doc_id, json) per store row; NULL columns are left out of the object."""
    fields = []
    for name, key in S.FIELD_TO_DOC_KEY.items():
        value = iso_with_offset(name, offset) if name == "detected_at" else F.col(name)
        fields.append(value.alias(key))
    return store.select("doc_id", F.to_json(F.struct(*fields)).alias("json"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write the ``json`` column as text files, one object per line (nothing is collected)."""
    docs.select("json").write.mode("overwrite").text(path)
