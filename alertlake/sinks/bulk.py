"""Batched sends of store rows to an external index.

Each Spark task cuts its partition into batches of ``batch_size`` rows and
hands each batch to a caller-supplied ``send`` function, retrying on error
with growing waits, and emits one status row per batch. Nothing passes
through the driver, and concurrency is bounded by the number of partitions.
Spark may rerun a task, so delivery is at least once; documents carry their
``doc_id`` so a resend replaces rather than duplicates.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

Sender = Callable[[int, int, list[dict]], None]


def attempted(
    send: Sender, partition: int, batch: int, rows: list[dict], attempts: int, backoff_seconds: float
) -> tuple[int, str | None]:
    """Send one batch, again after any failure; returns how often it was tried and the last error, if none succeeded."""
    error = None
    for tried in range(1, attempts + 1):
        try:
            send(partition, batch, rows)
            return tried, None
        except Exception as exc:  # whatever the caller's function raises is a failed attempt
            error = f"{type(exc).__name__}: {exc}"
            if tried < attempts:
                time.sleep(backoff_seconds * tried)
    return attempts, error


def send_in_batches(
    docs: DataFrame,
    send: Sender,
    batch_size: int = 500,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Send ``docs`` (doc_id, json) in batches; return (partition, batch, rows, attempts, ok, error).

    ``send(partition, batch, documents)`` raises on failure. Waits between
    attempts are backoff, 2 x backoff, ... seconds. A batch that still fails
    is reported with ``ok = false`` and the last error, and the task moves on.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        pending: list[dict] = []
        batch_no = 0
        status: list[dict] = []

        def flush(rows: list[dict]) -> None:
            nonlocal batch_no
            tried, err = attempted(send, part, batch_no, rows, attempts, backoff_seconds)
            status.append(
                {"partition": part, "batch": batch_no, "rows": len(rows), "attempts": tried,
                 "ok": err is None, "error": err}
            )
            batch_no += 1

        for frame in frames:
            for rec in frame.to_dict("records"):
                pending.append(rec)
                if len(pending) == batch_size:
                    flush(pending)
                    pending = []
            if status:
                yield pd.DataFrame(status, columns=STATUS_SCHEMA.fieldNames())
                status = []
        if pending:
            flush(pending)
        if status:
            yield pd.DataFrame(status, columns=STATUS_SCHEMA.fieldNames())

    return docs.mapInPandas(run, STATUS_SCHEMA)


class FolderIndex:
    """A ``send`` target that writes each batch as one JSON-lines file.

    The file name is the (partition, batch) pair, so a resent batch replaces
    its earlier file. ``root`` is an absolute path or a URI (``hdfs://``,
    ``s3://``, ``file://``) that every executor reaches.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, partition: int, batch: int, documents: list[dict]) -> None:
        files, root = FileSystem.from_uri(self.root)
        files.create_dir(root)
        path = f"{root}/batch-{partition:05d}-{batch:06d}.jsonl"
        lines = (json.dumps({"_id": d["doc_id"], "doc": json.loads(d["json"])}, ensure_ascii=False) for d in documents)
        with files.open_output_stream(f"{path}.part") as out:
            out.write("".join(f"{line}\n" for line in lines).encode())
        files.move(f"{path}.part", path)
