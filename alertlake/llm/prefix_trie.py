"""Prefix trie of conversations: which ones start with the same turns, and how much text that saves.

Every beginning of a conversation has a digest that combines the hashes of its
turns and their places. Conversations are compared in blocks of several turns
first, by the digest at the end of each block. Where all conversations that enter a
block leave it alike, the turns inside have the same members and need no grouping
of their own; only blocks in which conversations part are refined turn by turn.

Figures over whole subtrees need no walk along the trie. Each node belongs to its
smallest member, and a conversation owns the end of its path: from some turn on,
all its nodes are its own. It saves exactly the text before that turn, and a
subtree's figures are sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.storage import written

#: Copies of each undivided block that its conversations are dealt over, as very many may share it.
SALTS = 16


def _both(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with depth, counted from 1 in order of turn, nulls first.

    Null roles and texts become empty. Equal turn numbers are ordered by role and text.
    """
    plain = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return plain.withColumn("depth", F.row_number().over(order))


def _digested(turns: DataFrame, block_turns: int) -> DataFrame:
    """Per turn: digests up to it (``node``), before it (``parent``), and at both ends of its block; text lengths."""
    one, two = F.xxhash64("depth", "role", "text"), F.xxhash64("text", "depth", "role", F.lit(1))
    rows = numbered_turns(turns).select("conv_id", "depth", one.alias("h1"), two.alias("h2"), F.length("text").cast("long").alias("chars"))
    far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "n1": F.bit_xor("h1").over(far), "n2": F.bit_xor("h2").over(far),
        "before": F.sum("chars").over(far) - F.col("chars"), "block": F.expr(f"(depth - 1) div {block_turns}"),
    })
    rows = rows.select(
        "conv_id", "depth", "block", "chars", "before", _both(F.col("n1"), F.col("n2")).alias("node"),
        _both(F.col("n1").bitwiseXOR(F.col("h1")), F.col("n2").bitwiseXOR(F.col("h2"))).alias("parent"),
    )
    block = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns({"enters": F.first("parent").over(block), "leaves": F.last("node").over(block)})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined conversations of each node; rows come sorted, and only one hash is open at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id"))):
            if (a, b) != key:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _hashed(done)
    if key is not None:
        yield _hashed([(*key, digest.hexdigest())])


def _hashed(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame, block_turns: int = 4) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` holds conv_id, turn, role, text; ``conversations`` every conv_id once, also
    those without turns. More columns are ignored, and so are rows without
    conv_id. Columns: conv_id (smallest member), depth, parent_conv_id (null at
    the root), n_convs (members), n_children, n_leaves (nodes without children in
    the subtree), saved_tokens (characters that members share, summed over the
    subtree) and ends_sha256 (of the comma-joined members that end here). Repeated
    rows are turns of their own. Without conversations there is no node.
    """
    job = "prefix-trie"
    ids = written(conversations.where("conv_id is not null").select("conv_id").distinct(), job)
    rows = written(_digested(turns, block_turns), job)
    last = F.col("node") == F.col("leaves")

    # Blocks that all their conversations leave alike. All conversations enter the first block, so it counts as divided.
    alike = rows.where(last & (F.col("block") > 0)).groupBy("enters").agg(
        *[f(f"leaves.{c}").alias(f"{name}_{c}") for c in "ab" for name, f in (("least", F.min), ("most", F.max))]
    ).where("least_a = most_a and least_b = most_b").select("enters", F.lit(True).alias("undivided"))
    salted = alike.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    rows = written(
        rows.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")).join(salted, ["enters", "salt"], "left")
        .select("conv_id", "depth", "chars", "before", "node", "parent", F.when(F.col("undivided"), F.col("leaves")).otherwise(F.col("node")).alias("unit")), job,
    )

    # Members of each unit: a turn where conversations part, the end of a block where they do not.
    members = rows.where("unit = node")
    units = members.groupBy("unit").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = written(rows.join(units, ["unit", "conv_id"]), job)
    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(
        nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), job
    )

    # What each conversation shares with smaller ones, and whether it owns a node without children.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"), F.min("depth").alias("owns_from"))
    all_chars = rows.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    facts = written(all_chars.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"), "owns_from"
    ), job)
    sums = members.join(facts, "conv_id").groupBy("unit").agg(F.sum("shared").alias("shared_all"), F.sum("leaf").alias("n_leaves"))

    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("last.node.*", "conv_id")
    ends = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")
    ends = ends.select(_both(F.col("a"), F.col("b")).alias("node"), "ends_sha256")
    no_ends = F.sha2(F.lit(""), 256)

    own = facts.select("conv_id", F.col("shared").alias("own_shared"), "owns_from")
    found = written(nodes.join(sums, "unit").join(own, "conv_id").join(ends, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves",
        (F.col("shared_all") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256"), (F.col("depth") == F.col("owns_from")).alias("branches"),
    ), job)

    # A conversation's later nodes hang on its own; the first hangs on a node of another one.
    top = _root(ids, rows, facts, nodes)
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    deep = found.where("branches and depth > 1").join(parents, "parent")
    near = found.where("not branches or depth = 1").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(top["conv_id"]).cast("long")).otherwise(F.col("conv_id"))
    )
    below = near.select(*columns).unionByName(deep.select(*columns))
    root = [F.lit(top.get(name)).cast(kind).alias(name) for name, kind in below.dtypes]
    return below.unionByName(ids.sparkSession.range(min(1, top["n_convs"])).select(*root))


def _root(ids: DataFrame, rows: DataFrame, facts: DataFrame, nodes: DataFrame) -> dict:
    """The node that every conversation starts with; conversations without turns end there."""
    zero = F.lit(0).cast("long")
    silent = ids.join(rows.select("conv_id").distinct(), "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    ends = silent.repartition("a", "b").sortWithinPartitions("conv_id").mapInArrow(_hash_ends, "a long, b long, ends_sha256 string").first()
    saved = facts.agg(F.sum("shared").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")).first()
    return {
        "depth": 0, **ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first().asDict(),
        "n_children": nodes.where("depth = 1").count(), "n_leaves": saved["n_leaves"] or 1, "saved_tokens": saved["saved_tokens"] or 0,
        "ends_sha256": ends["ends_sha256"] if ends else hashlib.sha256().hexdigest(),
    }
