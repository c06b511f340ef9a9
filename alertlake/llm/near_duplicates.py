"""Near-duplicate documents by set sketches, register bands and exact comparison.

A document's set holds the hashes of its word shingles. Its sketch keeps, for
each of ``REGISTERS`` hash functions, the smallest hash of the set on an
exponential scale: ``floor(1 - log_b(minimum))``, cut to one byte. Sketches of
two sets merge by taking the larger register, and equal registers grow with
the sets' similarity.

The search runs in these steps, each a Spark job over all documents:

1. Documents with equal sets share one *node*; only nodes are compared.
2. Bands of registers bring similar nodes together. The node that meets most
   others becomes the centre of a band's bucket, and every other member is
   compared with it: first by the likelihood of their joint registers, then on
   the full sets.
3. Members that differ too much from their centre can still be similar to each
   other. Two such sets must share part of what sets them apart from the
   centre, so a join on those few shingles finds them without trying all
   pairs of a bucket. Members far from every centre are compared pairwise.
   Far members that can have a similar set among the near ones take part in
   both.
4. Links form components; the smallest doc_id names each.

Links come from exact set comparison (64-bit shingle hashes), so a reported
link is real. A pair at exactly the threshold shares no band with a
probability below one in a million (``band_shape``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.llm.storage import written
from alertlake.operators.graph import component_stars

REGISTERS = 384
#: Base and rate of the exponential scale; 1 to 10**8 shingles fit one byte per register.
BASE, RATE = 1.1, 8.0
#: Below this similarity to the centre a member is far from it.
NEAR = 0.35
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SKETCHES = "doc_id long, text_key long, n_shingles long, node long, registers binary"
_COMPARED = (
    "center long, node long, n long, n_center long, shared long, differs long, "
    "linked boolean, near boolean, leading int, difference array<long>"
)


def band_shape(min_percent: int, registers: int = REGISTERS, miss: float = 1e-6) -> tuple[int, int]:
    """(bands, rows): the most rows a band can have while a pair at the threshold is missed less often than ``miss``."""
    shapes = [(registers // rows, rows) for rows in range(1, registers + 1)]
    return [s for s in shapes if (1 - (min_percent / 100) ** s[1]) ** s[0] <= miss][-1]


def shingle_set(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text; A-Z count as a-z.

    A text with fewer words than a shingle is one shingle; without words the set is empty.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(words):
        return hashes
    k = min(len(words), words_per_shingle)
    joined = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        joined = joined * _STEP + hashes[i : len(words) - k + 1 + i]
    joined ^= joined >> np.uint64(32)
    joined *= _MIX
    joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def _hash_parameters(registers: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (
        rng.integers(0, 2**32, (registers, 1), dtype=np.uint32),
        rng.integers(0, 2**31, (registers, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
    )


def registers_of(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One byte per hash function: its smallest value over the set on the exponential scale."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(flips), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, ((short[start : start + 512] ^ flips) * factors).min(axis=1), out=least)
    minimum = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(minimum) / np.log(BASE)), 0, 255).astype(np.uint8)


def reach(min_percent: int) -> float:
    """Least similarity to a centre that a set can have while a set near that centre is similar to it.

    One less the similarity is a metric, so two similar sets differ by at most
    ``1 - min_percent / 100`` in how similar they are to a third.
    """
    return max(0.0, NEAR - (1 - min_percent / 100))


def _sketch(words_per_shingle: int, registers: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors = _hash_parameters(registers)
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                shingles = shingle_set(text.as_py() or b"", words_per_shingle)
                sizes.append(len(shingles))
                nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                sketches.append(registers_of(shingles, flips, factors).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"),
                    pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "node", "registers"],
            )

    return run


def joint_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from how often one register is above, below or equal to the other.

    ``a`` and ``b`` hold one pair of sketches a row, ``n_a`` and ``n_b`` the set sizes.
    """
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    grid = np.linspace(0.0, 1.0, 101)[None, :]
    jaccard = np.minimum(grid, np.minimum(u / v, v / u))

    def greater(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log(1 - np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p_above, p_below = greater(u - v * jaccard), greater(v - u * jaccard)
    p_equal = np.clip(1 - p_above - p_below, 1e-9, 1)
    likelihood = above * np.log(p_above) + below * np.log(p_below) + equal * np.log(p_equal)
    return np.take_along_axis(jaccard, likelihood.argmax(1)[:, None], 1)[:, 0]


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                for c in ("registers", "center_registers")
            )
            sizes = (batch.column(c).to_numpy().astype(float) for c in ("n", "n_center"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("center"), pa.array(joint_similarity(a, b, *sizes))],
                ["node", "center", "similarity"],
            )


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, center, similarity) of each pair, from the sketches alone."""
    left = nodes.select("node", F.col("n_shingles").alias("n"), "registers")
    right = nodes.select(
        F.col("node").alias("center"), F.col("n_shingles").alias("n_center"), F.col("registers").alias("center_registers")
    )
    both = pairs.join(left, "node").join(right, "center")
    return both.mapInArrow(_estimate, "node long, center long, similarity double")


def _compare(words_per_shingle: int, min_percent: int):
    """Compare full sets; for members within ``reach`` keep what sets them apart from their centre.

    ``leading`` is how much of the difference, in an order that all members
    share, must hold a shingle in common with a similar set. With d the size of
    the difference, a member below the threshold shares at least d minus the
    most that two similar sets may differ by; a member above it shares nearly
    half with any partner below it.
    """
    apart, within = 100 - min_percent, reach(min_percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, middle = None, None
        for batch in batches:
            rows = []
            for node, text, center, center_text in zip(
                *(batch.column(c).to_pylist() for c in ("node", "text", "center", "center_text"))
            ):
                if last != (center, len(center_text)):
                    last, middle = (center, len(center_text)), shingle_set(center_text, words_per_shingle)
                own = shingle_set(text, words_per_shingle)
                shared = len(np.intersect1d(own, middle, assume_unique=True))
                union = len(own) + len(middle) - shared
                differs = union - shared
                linked, near = 100 * shared >= min_percent * union, shared >= within * union
                leading = difference = None
                if near:
                    most = len(own) * apart // min_percent
                    least = int(differs * (min_percent / 100) / 2) if linked else differs - most
                    difference = np.setxor1d(own, middle, assume_unique=True).view(np.int64)
                    leading = differs - max(1, least) + 1
                rows.append((center, node, len(own), len(middle), shared, differs, linked, near, leading, difference))
            columns = list(zip(*rows)) if rows else [[]] * 10
            types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                [c.strip().split()[0] for c in _COMPARED.split(",")],
            )

    return run


def _node_pairs(members: DataFrame) -> DataFrame:
    """Each pair of nodes that share a bucket, once."""
    other = members.select("band", F.col("node").alias("center"))
    return members.select("band", "node").join(other, "band").where("node > center").select("node", "center").distinct()


def _apart_pairs(near: DataFrame, min_percent: int) -> DataFrame:
    """(center, node, other) of members within reach of one centre that may be similar though ``other`` is not linked to it.

    Differences are ordered by how many members share a shingle, rarest first,
    so that what most copies have in common brings nobody together. Two sets
    may differ by ``most`` shingles; the first one that both differences hold
    must then stand early enough in each.
    """
    job = "near-duplicates"
    open_centers = near.where("not linked").select("center").distinct()
    row = ["center", "node", "linked", "leading", "n", "differs"]
    parts = near.join(open_centers, "center", "left_semi").select(*row, F.explode("difference").alias("shingle"))
    shared = written(parts.groupBy("center", "shingle").agg(F.count(F.lit(1)).alias("members")), job)
    ordered = parts.join(shared, ["center", "shingle"]).groupBy(*row).agg(
        F.sort_array(F.collect_list(F.struct("members", "shingle"))).alias("difference")
    )
    signs = written(
        ordered.select(*row, F.posexplode(F.slice("difference", F.lit(1), F.col("leading"))).alias("place", "sign"))
        .where("sign.members > 1").select(*row, "place", "sign.shingle"), job,
    )
    other = signs.where("not linked").select(
        "center", "shingle", F.col("node").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("n", "differs", "place")]
    )
    apart = 100 - min_percent
    most = f"{apart} * (n + other_n) div {200 - apart}"
    pairs = signs.join(other, ["center", "shingle"]).where(f"""
        node != other and (linked or node < other)
        and 2 * place <= differs - other_differs + {most}
        and 2 * other_place <= other_differs - differs + {most}""")
    return pairs.select("center", "node", "other").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs`` (doc_id long, text string, more columns ignored).

    Documents with 100 * shared >= min_percent * union of their shingle sets
    are linked; component_id is the smallest doc_id reachable over links, and
    kept marks the document that has it. Null or wordless texts have an empty
    set and link to nothing. A row without doc_id still links others, and gets
    the component_id of its group, or null if no row of it has a doc_id.
    Repeated rows stay and get equal results.
    """
    job = "near-duplicates"
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = written(texts.mapInArrow(_sketch(words_per_shingle, REGISTERS), _SKETCHES), job)
    nodes = written(
        sketches.where("node is not null").groupBy("node").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"),
            F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        ).select("node", "row.doc_id", "row.text_key", "n_shingles", "registers"), job,
    )

    # Buckets of nodes that agree on a band of registers.
    bands, rows = band_shape(min_percent)
    keys = [F.xxhash64(F.lit(i), F.expr(f"substring(registers, {i * rows + 1}, {rows})")) for i in range(bands)]
    banded = nodes.select("node", F.explode(F.array(*keys)).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(banded.join(shared, "band"), job)
    met = members.groupBy("node").agg(F.struct(F.sum("size").alias("met"), "node").alias("top"))
    for _ in range(2):  # the second time, buckets of one large group agree on a common centre
        tops = written(members.join(met, "node").groupBy("band").agg(F.max("top").alias("top")), job)
        met = written(members.join(tops, "band").groupBy("node").agg(F.max("top").alias("top")), job)
    centers = tops.select("band", F.col("top.node").alias("center"))
    members = members.join(centers, "band").select("band", "node", "center")

    # Each member against its centre.
    likely = written(estimated(members.where("node != center").select("node", "center").distinct(), nodes), job)
    compared = compared_texts(likely.where(F.col("similarity") >= reach(min_percent) - 0.1), texts, nodes, words_per_shingle, min_percent)

    # Members apart from a centre they are still within reach of: join on what sets them apart.
    near = compared.where("near")
    pairs = _apart_pairs(near, min_percent)
    sides = [
        near.select("center", F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("difference").alias(f"d_{c}"))
        for c in ("node", "other")
    ]
    judged = pairs.join(sides[0], ["center", "node"]).join(
        sides[1], ["center", "other"]
    ).withColumn("differs", F.expr("size(d_node) + size(d_other) - 2 * size(array_intersect(d_node, d_other))"))
    # Twice the shared shingles and twice the union follow from both sizes and the difference.
    linked_apart = judged.where(
        100 * (F.col("n_node") + F.col("n_other") - F.col("differs"))
        >= min_percent * (F.col("n_node") + F.col("n_other") + F.col("differs"))
    ).select("node", F.col("other").alias("center"))

    # Members far from their centre: pairwise, unless the sketches rule the pair out.
    close = near.where(F.col("shared") >= NEAR * (F.col("shared") + F.col("differs"))).select("node", "center")
    far = members.where("node != center").join(close, ["node", "center"], "left_anti")
    rest = estimated(_node_pairs(far), nodes).where(F.col("similarity") >= min_percent / 100 - 0.15)
    linked_far = compared_texts(rest, texts, nodes, words_per_shingle, min_percent).where("linked")

    links = compared.where("linked").select("node", "center").unionByName(linked_apart).unionByName(
        linked_far.select("node", "center")
    )
    return _named(sketches, nodes, component_stars(links.toDF("u", "v")))


def compared_texts(
    pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words_per_shingle: int, min_percent: int
) -> DataFrame:
    """Exact comparison of (node, center) pairs on the full sets of one text of each node."""
    job = "near-duplicates"
    pairs = written(pairs.select("node", "center"), job)
    wanted = pairs.select("node").unionByName(pairs.select(F.col("center").alias("node"))).distinct()
    rows = nodes.select("node", "doc_id", "text_key").join(wanted, "node")
    bodies = written(
        texts.alias("t").join(
            rows.alias("r"), F.expr("t.text_key = r.text_key and t.doc_id <=> r.doc_id")
        ).groupBy("r.node").agg(F.first("t.text").cast("binary").alias("text")), job,  # repeated rows give one text
    )
    both = pairs.join(bodies, "node").join(bodies.select(F.col("node").alias("center"), F.col("text").alias("center_text")), "center")
    return written(both.mapInArrow(_compare(words_per_shingle, min_percent), _COMPARED), job)


def _named(sketches: DataFrame, nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Name each component by its smallest doc_id and give every row its component."""
    job = "near-duplicates"
    grouped = nodes.select("node", F.col("doc_id").alias("least")).join(
        stars.withColumnRenamed("vertex", "node"), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    grouped = written(grouped, job)
    least = written(grouped.groupBy("component").agg(F.min("least").alias("component_id")), job)
    names = written(grouped.join(least, "component").select("node", "component_id"), job)
    named = sketches.select("doc_id", "n_shingles", "node").join(names, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, min_percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near duplicates does, with all columns.

    The document with the smallest doc_id stays, and repeated rows of it become
    one. Rows without doc_id cannot be told apart and stay.
    """
    kept = near_duplicates(docs, words_per_shingle, min_percent).where("kept").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
