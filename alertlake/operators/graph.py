"""Connected groups of addresses linked by alerts.

Components come from star contraction: each round re-links every vertex's
larger neighbours to the smallest vertex it knows, then re-links the smaller
ones, so a path of n vertices shortens by a constant factor per round. The
loop ends when every vertex hangs directly on the smallest one of its
component; there is no round limit. Each half-round writes its links and its
smallest neighbours to the cluster's shared folder, which cuts the lineage and
leaves both sides of the next join as plain shuffles, so Spark can split the
links of a very busy vertex over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.session import run_dir


def address_edges(df: DataFrame) -> DataFrame:
    """Distinct undirected links between two different known addresses, smaller address first."""
    rows = df.where(
        (F.col("src_ip") != S.UNKNOWN_IP) & (F.col("dst_ip") != S.UNKNOWN_IP) & (F.col("src_ip") != F.col("dst_ip"))
    )
    return rows.select(
        F.least("src_ip", "dst_ip").alias("u"), F.greatest("src_ip", "dst_ip").alias("v")
    ).distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _larger_to_smallest(edges: DataFrame, path: str) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest of the vertex and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), f"{path}-smallest")
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return _written(linked.select(F.col("m").alias("u"), "v").distinct(), path)


def _smaller_to_smallest(edges: DataFrame, path: str) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of those neighbours."""
    smallest = _written(edges.groupBy("v").agg(F.min("u").alias("m")), f"{path}-smallest")
    moved = edges.join(smallest, "v").where(F.col("u") > F.col("m")).select(F.col("m").alias("u"), F.col("u").alias("v"))
    return _written(moved.unionByName(smallest.select(F.col("m").alias("u"), "v")).distinct(), path)


def _is_stars(edges: DataFrame) -> bool:
    """True if every larger end has one link and is nobody's smaller end."""
    ends = edges.select(F.col("v").alias("x"), F.lit(1).alias("links"), F.lit(0).alias("hub")).unionByName(
        edges.select(F.col("u").alias("x"), F.lit(0).alias("links"), F.lit(1).alias("hub"))
    )
    open_ends = ends.groupBy("x").agg(F.sum("links").alias("links"), F.max("hub").alias("hub"))
    return open_ends.where(F.col("links") + F.col("hub") > 1).isEmpty()


def component_stars(edges: DataFrame) -> DataFrame:
    """(vertex, component) of every vertex in ``edges`` (u, v) but the smallest of each component.

    ``component`` is the smallest vertex reachable. Loops and nulls in
    ``edges`` are ignored; an empty input gives an empty result.
    """
    path = run_dir(edges.sparkSession, "components")
    links = edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    )
    links = _written(links.distinct(), f"{path}/links")
    step = 0
    while not _is_stars(links):
        step += 1
        links = _larger_to_smallest(links, f"{path}/larger-{step}")
        links = _smaller_to_smallest(links, f"{path}/smaller-{step}")
    return links.select(F.col("v").alias("vertex"), F.col("u").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, label) with label the smallest vertex reachable from it, itself included."""
    return vertices.join(component_stars(edges), "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("label")
    )


def ip_graph_components(df: DataFrame) -> DataFrame:
    """One row per known address: its component (smallest address reachable) and component size."""
    known = df.select(F.explode(F.array("src_ip", "dst_ip")).alias("vertex")).where(
        F.col("vertex") != S.UNKNOWN_IP
    ).distinct()
    comp = connected_components(known, address_edges(df))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("vertex").alias("ip"), F.col("label").alias("component"), "component_size"
    )
