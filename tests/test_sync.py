import os

from alertlake.sinks.sync import delivered, start_record, sync

DOCS = "doc_id string, json string"


class _Index:
    """A made-up index: a file per accepted batch. Batches that hold a refused document fail at every attempt."""

    def __init__(self, folder, refused=()):
        self.folder, self.refused = folder, refused

    def __call__(self, run, batch, documents):
        with open(f"{self.folder}/tries", "a") as out:
            out.write("x")
        if any(d["doc_id"] in self.refused for d in documents):
            raise ValueError("refused")
        with open(f"{self.folder}/{run}-{batch}", "w") as out:
            out.write("\n".join(f"{d['doc_id']} {d['json']}" for d in documents))


def _accepted(folder):
    return sorted(line for name in os.listdir(folder) if name != "tries" for line in open(f"{folder}/{name}").read().split("\n"))


def test_a_second_run_sends_only_what_failed(spark, tmp_path):
    record, index = str(tmp_path / "record"), tmp_path / "index"
    index.mkdir()
    old = [(f"d{i}", "{}") for i in range(20)]
    new = old[:15] + [(f"d{i}", '{"a":1}') for i in range(15, 35)]
    start_record(spark.createDataFrame(old, DOCS), record)
    docs = spark.createDataFrame(new, DOCS)
    first = sync(docs, record, _Index(index, refused=["d20"]), batch_size=3, backoff_seconds=0.0).collect()
    failed = [r for r in first if r.error]
    assert sum(r.rows for r in first) == 20 and max(r.rows for r in first) <= 3
    assert [(r.attempts, r.error) for r in failed] == [(3, "ValueError: refused")]
    missing = {d.doc_id for d in failed[0].documents}
    assert len(_accepted(index)) == 20 - len(missing)

    second = sync(docs, record, _Index(index), batch_size=3).collect()
    assert {d.doc_id for r in second for d in r.documents} == missing
    assert _accepted(index) == sorted(f"{i} {j}" for i, j in new[15:])  # each exactly once
    assert sync(docs, record, _Index(index)).count() == 0
    assert delivered(spark, record).count() == 35
