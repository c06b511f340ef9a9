from pyspark.sql import functions as F

from alertlake.operators.graph import connected_components


def _components(spark, n, links):
    vertices = spark.createDataFrame([(i,) for i in n], "vertex long")
    edges = spark.createDataFrame(links, "u long, v long")
    return {r.vertex: r.label for r in connected_components(vertices, edges).collect()}


def test_long_chain_is_one_component(spark):
    got = _components(spark, range(1000), [(i, i + 1) for i in range(999)])
    assert got == {i: 0 for i in range(1000)}


def test_busy_vertex_loops_repeats_and_lone_vertices(spark):
    links = [(500, i) for i in range(100)] + [(7, 7), (500, 3), (3, 500), (200, 201)]
    got = _components(spark, [*range(100), 200, 201, 300, 500], links)
    assert got == {i: 0 for i in [*range(100), 500]} | {200: 200, 201: 200, 300: 300}


def test_no_links(spark):
    vertices = spark.range(3).select(F.col("id").alias("vertex"))
    edges = spark.createDataFrame([], "u long, v long")
    assert sorted(connected_components(vertices, edges).collect()) == [(0, 0), (1, 1), (2, 2)]
