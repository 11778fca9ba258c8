"""Exact positions and quantiles inside groups that may be very large.

A window partitioned by a group key sorts each group in a single task, so one
hot group (a day holding a third of all rows, a live page with millions of
events) becomes one straggler.  Here the rows are range-sorted across all
tasks instead; a group's rank is the number of its rows in earlier sort
partitions plus the position inside the row's own partition.  Only a small
table of per-(partition, group) counts moves between the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize


def rank_in_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` must make the order total within a group when ties matter.
    ``size_col``, when given, receives the number of rows of the group.
    """
    group_cols = list(group_cols)
    sorted_rows = (df.orderBy(*[F.col(c).asc_nulls_last() for c in group_cols], *order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_seq", F.monotonically_increasing_id()))
    # Ids must be the same for both consumers below, so the sorted rows are stored once.
    sorted_rows = materialize(sorted_rows)
    counts = sorted_rows.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    by_group = Window.partitionBy(*group_cols)
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    if size_col:
        offsets = offsets.withColumn("_size", F.sum("_n").over(by_group))
    keys = ["_part", *group_cols]
    o = offsets.select(*[F.col(c).alias("_o_" + c) for c in keys], "_before", "_first",
                       *(["_size"] if size_col else []))
    cond = None
    for c in keys:
        term = sorted_rows[c].eqNullSafe(o["_o_" + c])
        cond = term if cond is None else cond & term
    joined = sorted_rows.join(o, cond, "inner")
    out = joined.withColumn(rank_col, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("long"))
    return out.drop("_part", "_seq", "_before", "_first", "_size", *["_o_" + c for c in keys])


def exact_quantiles(values: DataFrame, group_col: str, value_col: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of non-null ``value_col`` per group.

    Quantile p of n sorted values v1..vn is the linear interpolation at
    position 1 + p*(n-1).  Returns one row per group with columns ``q<i>``
    in the order of ``probs``.

    Equal values are counted first, so only distinct values are sorted and a
    value that most rows share costs no more than any other.
    """
    counts = values.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    # The sort partition must be the same for both consumers below, so the sorted counts are stored once.
    ordered = materialize(counts.orderBy(group_col, value_col).withColumn("_part", F.spark_partition_id()))
    by_group = Window.partitionBy(group_col)
    before = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part", group_col).agg(F.sum("_c").alias("_t"))
               .select(F.col("_part").alias("_p"), F.col(group_col).alias("_g"), F.sum("_t").over(by_group).alias("_n"),
                       F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_before")))
    running = F.sum("_c").over(Window.partitionBy("_part", group_col).orderBy(value_col)
                               .rowsBetween(Window.unboundedPreceding, 0))
    placed = (ordered.withColumn("_running", running)
              .join(offsets, (F.col("_part") == F.col("_p")) & F.col(group_col).eqNullSafe(F.col("_g")))
              .withColumn("_last", F.col("_before") + F.col("_running")))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        at = lambda place: F.max(F.when((F.col("_last") - F.col("_c") < place) & (place <= F.col("_last")), F.col(value_col)))
        aggs += [at(F.floor(pos)).alias(f"_lo{i}"), at(F.ceil(pos)).alias(f"_hi{i}"), F.max(pos - F.floor(pos)).alias(f"_f{i}")]
    picked = placed.groupBy(group_col).agg(*aggs)
    return picked.select(group_col, *[
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))])
