"""Distributed ranks and exact quantiles against brute force on skewed groups."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import exact_quantiles, rank_in_groups


def test_rank_matches_window_on_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 11}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_in_groups(df, ["g"], order, size_col="n").select("id", "rank", "n")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rank"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(9)
    rows = [("a", float(rnd.randint(-20, 20)) / 4) for _ in range(1001)] + [("b", 7.0)] + \
           [("c", float(x)) for x in (1, 2)] + [("c", None)]
    df = spark.createDataFrame(rows, "m string, v double")
    got = {r.m: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "m", "v", [0.25, 0.5, 0.75]).collect()}
    for m in ("a", "b", "c"):
        vals = [v for k, v in rows if k == m and v is not None]
        want = tuple(np.quantile(vals, [0.25, 0.5, 0.75]))
        assert np.allclose(got[m], want)
