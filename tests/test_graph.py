"""Nodes linked by shared groups."""

from pyspark.sql import functions as F

from roomwatch.operators import graph


def test_groups_with_a_common_member_share_their_edges(spark):
    # Every group holds "m", which is nobody's least member, and three of twenty others.
    rows = [(g, node) for g in range(200) for node in ("m", *(f"a{(g * step) % 20}" for step in (1, 3, 7)))]
    table = spark.createDataFrame(rows, "g int, name string")
    edges = graph.star_edges(table, ["g"], "name", table.groupBy("name").agg(F.count("*").alias("n")))
    assert sorted(map(tuple, edges.collect())) == sorted((f"a{i}", "m") for i in range(20))


def test_linked_members(spark):
    rows = [(1, "x", "b"), (1, "x", "c"), (1, "x", "c"), (2, "x", "c"), (2, "x", "a"), (2, "y", "d"), (3, "x", "e"), (3, "x", "f"),
            (None, "x", "g"), (None, "x", "h"), (4, "x", None), (4, "x", "i"), (5, "x", "j"), (5, "x", "j")]
    found = graph.linked_members(spark.createDataFrame(rows, "g int, kind string, name string"), ["g", "kind"], "name")
    assert sorted(map(tuple, found.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("e", "e", 2), ("f", "e", 2)]
