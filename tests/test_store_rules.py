import datetime as dt

from alertlake import schema as S
from alertlake.operators import store as ST


def _store(spark, rows):
    return spark.createDataFrame(rows, S.STORE_SCHEMA)


def _row(doc_id, ts, src="10.0.0.1", dst="10.0.0.2", name="n", load_id=1, load_seq=1):
    return (doc_id, doc_id, ts, src, 1, dst, 2, "TLS", "malware", name, "severity_1", "d",
            ts.date() if ts else None, load_id, load_seq)


def test_latest_arrival_wins_even_with_new_date(spark):
    old = _store(spark, [_row("a", dt.datetime(2025, 3, 1), load_id=1, load_seq=1)])
    new = _store(spark, [_row("a", dt.datetime(2025, 4, 1), load_id=2, load_seq=9),
                         _row("a", dt.datetime(2025, 5, 1), load_id=2, load_seq=5)])
    merged = ST.merge_latest(old, new).collect()
    assert len(merged) == 1 and merged[0]["detected_at"] == dt.datetime(2025, 4, 1)


def test_keyless_rows_stay_distinct(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "e")], "ingest_seq bigint, event_id string")
    ids = [r["doc_id"] for r in ST.assign_doc_ids(df).orderBy("ingest_seq").collect()]
    assert len(set(ids[:2])) == 2 and ids[2] == "e"
    import hashlib

    assert ids[0] == hashlib.sha256(b"1").hexdigest()


def test_change_classification(spark):
    store = _store(spark, [_row("a", dt.datetime(2025, 3, 1))])
    fields = S.SEARCH_FIELDS
    base = dict(zip(["doc_id"] + fields, ["a", "a", dt.datetime(2025, 3, 1), "10.0.0.1", 1, "10.0.0.2", 2, "TLS",
                                           "malware", "n", "severity_1", "d"]))
    rows = [
        dict(base, ingest_seq=10),
        dict(base, ingest_seq=11, threat_level="severity_2"),
        dict(base, ingest_seq=12, doc_id="z", event_id="z"),
        dict(base, ingest_seq=13, doc_id="z", event_id="z", details=None),
        dict(base, ingest_seq=14, doc_id="z", event_id="z", details=None),
    ]
    schema = "ingest_seq bigint, doc_id string, " + ", ".join(
        f"{f} {t}" for f, t in zip(fields, ["string", "timestamp_ntz", "string", "int", "string", "int", "string",
                                           "string", "string", "string", "string"]))
    incoming = spark.createDataFrame([tuple(r[k] for k in ["ingest_seq", "doc_id"] + fields) for r in rows], schema)
    got = {r[0]: r[2] for r in ST.classify_changes(store, incoming).collect()}
    assert got == {10: "same", 11: "update", 12: "insert", 13: "update", 14: "same"}
