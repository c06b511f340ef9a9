import json

import pytest

from alertlake.plans import store
from tests.conftest import data_dir
from tests.oracle import assert_same

ORACLE = [
    "assign_doc_ids",
    "ingest_alert_rows",
    "store_load_changes",
    "store_snapshot_diff",
    "search_threat_name",
    "search_ip",
    "search_time_range",
    "search_all",
    "search_threat_tokens",
    "threat_token_index",
    "ip_daily_index",
    "search_requests_batch",
    "search_hit_counts",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE)
def test_store_job_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    df = getattr(store, name)(spark, d)
    assert_same(df, getattr(store, name.upper() + "_SQL"), d)


def test_export_round_trip(spark):
    d = data_dir("sf0.001")
    docs = {r["doc_id"]: json.loads(r["json"]) for r in store.export_search_docs(spark, d).collect()}
    rows = store.read_store(spark, d + "/alert_store.parquet").collect()
    assert len(docs) == len(rows)
    for r in rows:
        doc = docs[r["doc_id"]]
        if r["detected_at"] is None:
            assert "timestamp" not in doc
        else:
            assert doc["timestamp"] == r["detected_at"].strftime("%Y-%m-%dT%H:%M:%S.") + "000+08:00"
        assert doc.get("threatName") == r["threat_name"]
        assert doc.get("sourcePort") == r["src_port"]
        assert doc.get("details") == r["details"]


def test_bulk_send_batches_and_retries(spark, scratch_dir):
    from alertlake.sinks.bulk import send_in_batches

    docs = spark.range(1001).selectExpr("CAST(id AS STRING) AS doc_id", "'{}' AS json").coalesce(1)

    def send(partition, batch, documents):
        if batch == 1:
            raise OSError("index unavailable")

    status = sorted(send_in_batches(docs, send, backoff_seconds=0.0).collect(), key=lambda r: r["batch"])
    assert [r["rows"] for r in status] == [500, 500, 1]
    assert [r["attempts"] for r in status] == [1, 3, 1]
    assert [r["ok"] for r in status] == [True, False, True]
