"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``edges (a, b)``; a component is named by its smallest id.

    Edges are turned towards small ids in turns: each vertex first links its
    larger neighbours, then its smaller ones, to the smallest id it knows. That
    leaves a star around the smallest id of each component after a number of
    rounds that grows with the logarithm of the graph. All steps are joins and
    pre-aggregated minima, so a vertex with many neighbours is no special case.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = written(edges, "edges")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where((b > a) & (b != F.col("m"))).select(b.alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = written(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    centres = edges.select(b.alias("id"), b.alias("component")).distinct()
    return edges.select(a.alias("id"), b.alias("component")).unionByName(centres)


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and a sum over them, by which a round without changes is seen."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)
