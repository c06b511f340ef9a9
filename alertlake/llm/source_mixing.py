"""Mix sources of documents to target weights, on a schedule that keeps the mix even at every point.

Each source gets a target number of words. Its documents, in shuffled order, form
one stream of words that may start again from the front, and the stream is cut
into blocks of equal length. A van der Corput sequence says which source comes
next: its points fall into intervals as wide as each source's number of blocks,
so any stretch of the schedule holds the sources in nearly their target shares.
The n-th slot of a source takes the n-th block of its stream.

All steps are Spark expressions. Positions in a stream and ranks of slots are
sums over everything before; they are taken in two steps (whole parts, then
inside a part), so that a source with most of the documents is no single task.
Only the sources themselves, one small row each, are ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.storage import written

#: Rows of one source that are ordered together.
PART = 1 << 13
#: Pieces that the range of points is cut into to find the source of each.
CELLS = 4096
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: str) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def with_sums_before(df: DataFrame, group: str, part: str, order: list[Column], amounts: dict[str, str]) -> DataFrame:
    """Add sums over the earlier rows of the same ``group``, ordered by ``part`` and then ``order``.

    ``amounts`` names each new column and what it adds up.
    """
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(*_BEFORE)
    parts = Window.partitionBy(group).orderBy(part).rowsBetween(*_BEFORE)
    whole = df.groupBy(group, part).agg(*[F.sum(F.expr(what)).alias(f"in_{name}") for name, what in amounts.items()])
    earlier = whole.select(group, part, *[F.coalesce(F.sum(f"in_{name}").over(parts), F.lit(0)).alias(f"to_{name}") for name in amounts])
    sums = {name: F.col(f"to_{name}") + F.coalesce(F.sum(F.expr(what)).over(inside), F.lit(0)) for name, what in amounts.items()}
    return df.join(earlier, [group, part]).withColumns(sums).drop(*[f"to_{name}" for name in amounts])


def with_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): ``share`` times all sizes, dealt by weight.

    No source gets more than ``repeats`` times its size; what is left over goes
    to the others by weight. Sources are tried from the one with the least room
    for its weight: each is full if its part of what remains exceeds its room.
    """
    everyone, tighter = Window.partitionBy(), Window.orderBy(F.try_divide("room", "weight").asc_nulls_last(), "source").rowsBetween(*_BEFORE)
    df = sources.withColumns({"room": (F.col("source_size") * repeats).cast("double"), "wanted": F.sum("source_size").over(everyone) * F.lit(share)})
    left = F.col("wanted") - F.coalesce(F.sum("room").over(tighter), F.lit(0.0))
    others = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(tighter), F.lit(0.0))
    df = df.withColumn("full", (F.col("weight") > 0) & (F.col("room") * others <= F.col("weight") * left))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everyone)
    others = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    even = F.coalesce(F.col("weight") * F.try_divide(left, others), F.lit(0.0))
    return df.withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(even)).drop("room", "wanted", "full")


def slots(sources: DataFrame, n: int) -> DataFrame:
    """(source_no, block, slot) of the ``n`` blocks of all sources; the mix takes them in ascending order of slot.

    ``sources`` holds source_no, blocks, and first (blocks of the sources before).
    Reading the bits of a point backwards gives its place in the van der Corput sequence.
    """
    bits = max(1, (n - 1).bit_length())
    last = F.col("first") + F.col("blocks") - 1
    cells = sources.where("blocks > 0").withColumn(
        "cell", F.explode(F.sequence(F.expr(f"first * {CELLS} div {n}"), F.floor(last * CELLS / n).cast("long")))
    )
    points = sources.sparkSession.range(n).withColumn("cell", F.expr(f"id * {CELLS} div {n}"))
    place = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    taken = points.join(cells, "cell").where((F.col("id") >= F.col("first")) & (F.col("id") <= last)).select(
        "source_no", place.alias("slot")
    ).withColumn("part", F.expr(f"slot div {PART}"))
    return with_sums_before(taken, "source_no", "part", [F.col("slot")], {"block": "1L"}).select("source_no", "block", "slot")


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 2, block_words: int = 2048) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source; more columns ignored) as stretches of documents.

    ``weights`` holds one weight per source (source, weight); a source without
    one is not used. A null source is a source like any other. Returns doc_id,
    source, size (words), source_size, target, number (of the document in its
    source), slot, first_word and end_word (exclusive): one row per stretch of
    words taken, to be read by slot and number. A document that is not taken,
    such as an empty one, has one row without slot. Repeated rows are documents
    of their own. The same documents give the same mix.
    """
    job = "source-mixing"
    sized = written(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("key")), job)
    own = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    own = own.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.*", F.coalesce(F.col("w.weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    by_name = Window.orderBy("source")
    goals = with_targets(own, share, repeats).withColumns({
        "goal": F.round("target").cast("long"), "source_no": F.row_number().over(by_name),
    }).withColumn("blocks", F.ceil(F.col("goal") / block_words).cast("long"))
    sources = written(goals.withColumn("first", F.coalesce(F.sum("blocks").over(by_name.rowsBetween(*_BEFORE)), F.lit(0))), job)
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0)).alias("blocks"), F.coalesce(F.sum("documents"), F.lit(0)).alias("documents")).first()

    parts = total["documents"] // PART + 1
    named = sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.*", "s.source_no", "s.source_size", "s.target", "s.goal", F.pmod("key", F.lit(parts)).alias("part")
    )
    order = [F.col("key"), F.col("doc_id"), F.col("size")]
    streams = written(with_sums_before(named, "source_no", "part", order, {"begin": "size", "number": "1L"}), job)

    # Each time round, the words of a document that lie before the goal, cut at the ends of blocks.
    rounds = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: i * F.col("source_size") + F.col("begin"))
    laid = streams.withColumn("start", F.explode(rounds)).where("size > 0 and start < goal").withColumn("end", F.expr("least(start + size, goal)"))
    cut = laid.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    stretches = cut.join(slots(sources, total["blocks"]), ["source_no", "block"]).select(
        "source_no", "number", "slot", F.expr(f"greatest(0, block * {block_words} - start)").alias("first_word"),
        F.expr(f"least(end, (block + 1) * {block_words}) - start").alias("end_word"),
    ) if total["blocks"] else None
    columns = ["doc_id", "source", "size", "source_size", "target", "number"]
    if stretches is None:
        return streams.select(*columns, *[F.lit(None).cast("long").alias(c) for c in ("slot", "first_word", "end_word")])
    return streams.join(stretches, ["source_no", "number"], "left").select(*columns, "slot", "first_word", "end_word")


def words_taken(mix: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of each document of a mix; taken counts repeats."""
    taken = F.coalesce(F.sum(F.col("end_word") - F.col("first_word")), F.lit(0)).alias("taken")
    return mix.groupBy("source", "number", "doc_id", "size", "source_size", "target").agg(taken).drop("source", "number")
