"""Sharding by a weighted tree of regions, racks and shards.

Every shard draws a number from a document's key and its own number, weighted by
the shard's weight.  A rack's draw is the best of its shards' and a region's the
best of its racks', so each takes documents in proportion to the weight below it,
and a document goes down the tree along the best draws.  A change of weight moves
documents only into or out of the shard that changed, whatever the number of
shards.  All draws are column expressions: no data is shuffled to place a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(n_shards: int, racks_in_region: int = 4, shards_in_rack: int = 2) -> Tree:
    """A tree of equal shards, given by their number alone; they fill racks and regions in order."""
    tree: Tree = {}
    for shard in range(n_shards):
        rack = shard // shards_in_rack
        tree.setdefault(f"region-{rack // racks_in_region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, shard: int, weight: float) -> Column:
    """A shard's exponential draw of the given rate: the smallest of several wins in proportion to weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(weight)).alias("draw"), F.lit(shard).alias("shard"))


def _best_below(key: Column, node: dict) -> Column:
    """The best draw among the shards below a node, and its shard."""
    draws = [_best_below(key, child) if isinstance(child, dict) else _draw(key, name, child)
             for name, child in node.items() if _weight(child) > 0]
    return F.array_min(F.array(*draws))


def shard_of(key: str | Column, tree: Tree) -> Column:
    """The shard of each key.  Null keys are a key like any other; shards of weight 0 get nothing."""
    if _weight(tree) <= 0:
        raise ValueError("no shard has a weight above 0")
    return _best_below(F.col(key) if isinstance(key, str) else key, tree)["shard"].cast("int")


def numbered_in_shards(docs: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot",
                       part_rows: int = 100_000) -> DataFrame:
    """``docs`` with a gapless number from 0 within each shard; rows with equal keys are numbered in any order.

    A shard may hold more rows than one task can sort, so it is numbered in
    parts of about ``part_rows`` rows, each beginning where the one before ends.
    """
    rows = docs.count()
    parts = max(64, -(-rows // part_rows))
    dealt = docs.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key_col)), F.lit(parts)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard_col, "_part").count()
              .select(F.col(shard_col).alias("_shard"), F.col("_part").alias("_own"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(key_col)) - 1
    return (dealt.withColumn("_place", place)
            .join(starts, (F.col(shard_col) == F.col("_shard")) & (F.col("_part") == F.col("_own")))
            .withColumn(slot_col, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_part", "_place", "_shard", "_own", "_start"))
