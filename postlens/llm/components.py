"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links in columns ``a`` and ``b``.

    The component is the smallest node reachable.  Rounds of large-star and
    small-star steps (Kiveris et al., 2014) move every node next to the
    smallest node it knows, until every component is a star; the number of
    rounds grows with the logarithm of the longest chain.  Each round is
    written to the shared folder.  Null ends and self-links are ignored.
    """
    edges = _round(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges_large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges_large = edges_large.where("a <> b").distinct()
        lowest = edges_large.groupBy("a").agg(F.min("b").alias("m"))
        small = edges_large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = _round(small.unionByName(lowest.withColumnRenamed("m", "b")))
        if _mark(new) == _mark(edges):
            break
        edges = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _round(edges: DataFrame) -> DataFrame:
    return stored(edges.distinct(), "links")


def _mark(edges: DataFrame) -> tuple:
    """A fingerprint of the set of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
