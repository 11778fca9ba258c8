"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) reaches: columns node, component.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    its smallest neighbour, until each component is a star.  Rounds grow with
    the logarithm of a component's size.  A node's smallest neighbour is found
    by a partial aggregate and joined back, so a node with millions of
    neighbours is split over tasks.  Each round is stored, so a lost executor
    costs one round at most.
    """
    star = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        mark = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = (both.join(lowest, F.col("a") == F.col("n")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.unionByName(lowest.where("m < n").select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = (large.join(low, F.col("a") == F.col("n")).where("b > m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        star = materialize(small.unionByName(low.select(F.col("n").alias("a"), F.col("m").alias("b"))).distinct())
    roots = star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
