"""Loads write what belongs beside a snapshot before it counts, and empty inputs keep their types and totals."""

import pytest

import run_job
from alertlake.operators import report as R
from alertlake.operators import sketches as K
from alertlake.plans import ingest, store
from alertlake.plans.cleaning import clean_alert_rows
from alertlake.sinks.snapshots import beside, committed_versions, write_snapshot
from alertlake.sources.tables import RAW_ROWS_SCHEMA, read_cleaned
from tests.conftest import data_dir


def test_stop_before_the_side_table_leaves_no_version(spark, scratch_dir):
    root = f"{scratch_dir}/snapshot-archive"  # a parent folder may look like a snapshot
    rows = spark.range(3)
    broken = rows.selectExpr("raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(rows, root, along={"changes": broken})
    assert committed_versions(spark, root) == []
    path = write_snapshot(rows, root, along={"changes": rows.limit(1)})
    assert committed_versions(spark, root) == [1]
    assert beside(path, "changes") == f"{root}/changes-000001"
    assert spark.read.parquet(beside(path, "changes")).count() == 1


def test_empty_and_undated_tables_keep_their_types(spark, scratch_dir):
    empty = spark.createDataFrame([], RAW_ROWS_SCHEMA)
    undated = spark.createDataFrame([(1, 1) + (None,) * 12], RAW_ROWS_SCHEMA)
    for name, rows, n in (("empty", empty, 0), ("undated", undated, 1)):
        rows.write.parquet(f"{scratch_dir}/{name}/alert_rows.parquet")
        cleaned = ingest.clean_alert_rows(spark, f"{scratch_dir}/{name}")
        assert cleaned.count() == n
        assert dict(cleaned.dtypes) == dict(clean_alert_rows(rows).dtypes)


def test_totals_of_an_empty_input(spark):
    empty = clean_alert_rows(spark.createDataFrame([], RAW_ROWS_SCHEMA))
    assert [tuple(r) for r in R.category_protocol_rollup(empty).collect()] == [("total", None, None, 0, 0, None)]
    assert [tuple(r) for r in K.approx_distinct_iocs(empty).collect()] == [(None, 0.0)]


def test_jobs_run_from_paths(spark, scratch_dir, capsys):
    tables = data_dir("sf0.001")
    run_job.main(["clean-rows", f"{tables}/alert_rows.parquet", f"{scratch_dir}/cleaned"])
    assert read_cleaned(spark, f"{scratch_dir}/cleaned").count() == spark.read.parquet(f"{tables}/alert_rows.parquet").count()
    capsys.readouterr()
    arguments = ["ingest-rows", f"{tables}/alert_rows.parquet", f"{scratch_dir}/store"]
    with pytest.raises(SystemExit):
        run_job.main(arguments)
    run_job.main([*arguments, "--store", f"{tables}/alert_store.parquet"])
    snapshot = capsys.readouterr().out.strip()
    assert store.read_store(spark, snapshot).count() > spark.read.parquet(f"{tables}/alert_store.parquet").count()
