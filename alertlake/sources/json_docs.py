"""JSON search documents: split well-formed objects from bodies that are not.

Bodies are parsed once into Spark's VARIANT type on the executors. A body is
loadable only when it is a JSON object; anything else (cut-off text, empty
text, HTML, ``null``, arrays, scalars) is returned by ``rejected_docs``, so
the two functions split the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_DOC_TS = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _variant(body: Column) -> Column:
    return F.try_parse_json(body)


def _listed(body: Column) -> Column:
    """The body as the only member of a JSON array; NULL if it is not JSON."""
    return _variant(F.concat(F.lit("["), body, F.lit("]")))


def is_json_object(body: Column | str) -> Column:
    """True when the whole body is one JSON object (NULL body gives false)."""
    b = F.col(body) if isinstance(body, str) else body
    # The parser stops after the first value, so text behind it shows only when the body stands inside other JSON.
    member = _variant(F.concat(F.lit('{"v":'), b, F.lit("}")))
    # A JSON value that begins with a brace is an object.
    return F.coalesce(F.ltrim(b, F.lit(" \t\n\r")).startswith("{") & _listed(b).isNotNull() & member.isNotNull(), F.lit(False))


def _member(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _text(v: Column, key: str) -> Column:
    """A member as text: strings exactly, numbers as their decimal text, JSON null as NULL."""
    return F.try_variant_get(v, f"$.{key}", "string")


def _port(v: Column, key: str) -> Column:
    """A JSON integer in int range, or text that reads as an integer port; else NULL."""
    x = _member(v, key)
    kind = _kind(x)
    as_int = F.try_variant_get(x, "$", "int")
    as_text = C.port_or_null(F.try_variant_get(x, "$", "string"))
    return F.when(kind.isin(*_INTEGRAL), as_int).when(kind == "STRING", as_text)


def _doc_time(v: Column, key: str) -> Column:
    """Wall-clock time as written; an offset or 'Z' is ignored, never applied."""
    x = _member(v, key)
    t = F.when(_kind(x) == "STRING", F.try_variant_get(x, "$", "string"))
    # Text of another form extracts as the empty string, which is no time.
    return F.regexp_extract(t, _DOC_TS, 1).try_cast("timestamp_ntz")


def parse_docs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed alert fields of every body that is a JSON object (repeats kept)."""
    keep = keep if keep is not None else ["load_id"]
    v = F.col("_v")
    parsed = docs.where(is_json_object("body")).select(*keep, "body", _variant(F.col("body")).alias("_v"))
    cols = []
    for name, key in S.FIELD_TO_DOC_KEY.items():
        if name == "detected_at":
            cols.append(_doc_time(v, key).alias(name))
        elif name in ("src_port", "dst_port"):
            cols.append(_port(v, key).alias(name))
        else:
            cols.append(_text(v, key).alias(name))
    return parsed.select(*keep, "body", *cols)


def parse_search_docs(docs: DataFrame) -> DataFrame:
    """(load_id, the eleven typed alert fields) per JSON-object body."""
    return parse_docs(docs).drop("body")


def rejected_docs(docs: DataFrame) -> DataFrame:
    """Rows whose body is not a JSON object, unchanged and as often as they occur."""
    return docs.where(~is_json_object("body")).select("load_id", "body")
