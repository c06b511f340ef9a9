"""The keyed alert store: document keys, latest-arrival-wins merges and
change classification.

A store row is one alert per ``doc_id``. Later arrivals replace earlier ones
whole; the arrival order is ``(load_id, load_seq)``, both growing with time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake import schema as S


def doc_key(event_id: Column | str, fallback: Column) -> Column:
    """The event id as given, or the lower-case hex SHA-256 of ``fallback`` text."""
    e = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.coalesce(e, F.sha2(fallback.cast("string"), 256))


def assign_doc_ids(df: DataFrame, seq_col: str = "ingest_seq") -> DataFrame:
    """Add ``doc_id``: the event id, or a stable key from the arrival position.

    Hashing the arrival position keeps keyless rows distinct and makes a rerun
    (or a retried task) produce the same keys.
    """
    return df.withColumn("doc_id", doc_key("event_id", F.col(seq_col)))


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``.

    Spark plans ``row_number() ... = 1`` with a group limit before the shuffle,
    so repeated keys are thinned map-side and only survivors are exchanged.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def arrival_order() -> list[Column]:
    """Latest arrival first: greatest (load_id, load_seq)."""
    return [F.col("load_id").desc_nulls_last(), F.col("load_seq").desc_nulls_last()]


def to_store_rows(normalized: DataFrame) -> DataFrame:
    """Search-profile rows with doc_id, load_id and load_seq to the store's columns."""
    return normalized.withColumn("event_date", F.to_date("detected_at")).select(*S.STORE_COLUMNS)


def merge_latest(store: DataFrame, incoming: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Union the store and incoming rows and keep, per doc_id, the latest arrival."""
    both = store.select(*S.STORE_COLUMNS).unionByName(incoming.select(*S.STORE_COLUMNS))
    return latest_per_key(both, "doc_id", order or arrival_order())


def merge_batch(store: DataFrame, incoming: DataFrame, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Merge a micro-batch into the store; returns (untouched store rows, merged rows).

    Store rows whose key the batch does not touch pass through; only touched
    rows and the batch are compared for the latest per key. ``store`` and
    ``incoming`` must have the same columns.
    """
    keys = incoming.select("doc_id").distinct()
    untouched = store.join(keys, "doc_id", "left_anti")
    touched = store.join(keys, "doc_id", "left_semi")
    return untouched, latest_per_key(touched.unionByName(incoming), "doc_id", order)


def classify_changes(store: DataFrame, incoming: DataFrame, seq_col: str = "ingest_seq") -> DataFrame:
    """Label each incoming row insert, update or same against the version current just before it.

    ``incoming`` holds search-profile rows with ``doc_id`` and ``seq_col``. The
    previous version is the latest earlier incoming row with the same doc_id,
    else the store row. One window per doc_id computes it; the store side is
    joined as one extra row at the front of each key's sequence.
    """
    fields = S.SEARCH_FIELDS
    inc = incoming.select(
        F.col(seq_col).alias("_seq"), "doc_id", F.lit(1).alias("_src"), *fields
    )
    old = store.select(F.lit(None).cast("bigint").alias("_seq"), "doc_id", F.lit(0).alias("_src"), *fields)
    both = inc.unionByName(old)
    w = Window.partitionBy("doc_id").orderBy(F.col("_src"), F.col("_seq"))
    payload = F.struct(*fields)
    prev = F.lag(payload).over(w)
    labelled = both.select(
        "_seq",
        "doc_id",
        "_src",
        F.when(prev.isNull(), F.lit("insert"))
        .when(prev.eqNullSafe(payload), F.lit("same"))
        .otherwise(F.lit("update"))
        .alias("change"),
    )
    return labelled.where(F.col("_src") == 1).select(F.col("_seq").alias(seq_col), "doc_id", "change")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per doc_id of either snapshot: inserted, removed, replaced or unchanged.

    One full outer join on the key; rows compare on every store column
    (a NULL equal only to a NULL).
    """
    cols = [c for c in S.STORE_COLUMNS if c != "doc_id"]
    a = old.select("doc_id", F.struct(*cols).alias("_old"))
    b = new.select("doc_id", F.struct(*cols).alias("_new"))
    joined = a.join(b, "doc_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select("doc_id", change.alias("change"))


def revision_history(arrivals: DataFrame) -> DataFrame:
    """Every version of each alert and the arrivals between which it was current.

    ``arrivals`` holds store rows of all loads, repeats included. Neighbouring
    arrivals of a doc_id with the same alert fields (a NULL equal only to a
    NULL) are one version; a return to earlier content is a new one. The
    current version has no ``to_load`` and ``to_seq``.
    """
    in_order = Window.partitionBy("doc_id").orderBy("load_id", "load_seq")
    fields = F.struct(*S.RAW_FIELDS)
    changed = F.coalesce(~fields.eqNullSafe(F.lag(fields).over(in_order)), F.lit(True)) | (F.row_number().over(in_order) == 1)
    numbered = arrivals.select("doc_id", *S.RAW_FIELDS, "load_id", "load_seq", changed.cast("int").alias("_new")).withColumn(
        "version", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    # The first arrival of a version carries its fields; the next version's first arrival ends it.
    last = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "version"))
    firsts = numbered.withColumn("arrivals", last).where("_new = 1")
    following = Window.partitionBy("doc_id").orderBy("version")
    return firsts.select(
        "doc_id", "version", *S.RAW_FIELDS, "arrivals", F.col("load_id").alias("from_load"), F.col("load_seq").alias("from_seq"),
        F.lead("load_id").over(following).alias("to_load"), F.lead("load_seq").over(following).alias("to_seq"),
    )
