"""Connected components of a graph given by its edges, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import written


def _hang(edges: DataFrame) -> DataFrame:
    """Hang each node's neighbours, and the node, on the lowest of them all."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "of")
    hung = edges.join(lowest, F.col("a") == F.col("of"))
    return hung.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")), F.struct("a", F.col("root").alias("b")))).alias("e")).select("e.*")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) from edges (a, b): the component is its lowest node.

    Rounds of star contraction: first every node hangs its higher neighbours on the lowest
    one it knows, then every node hangs its lower neighbours. Each round is written to the
    shared folder; when one changes nothing, all nodes hang on their root.
    """
    edges = written(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).filter("a > b").distinct()
        edges = written(_hang(large).filter("a > b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
