"""Silver and gold layers: means per story and day, and the importance score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SILVER_MEANS = [
    ("avg_num_sources", "num_sources"),
    ("avg_tone", "avg_tone"),
    ("avg_goldstein_scale", "goldstein_scale"),
    ("avg_num_articles", "num_articles"),
]
SILVER_COLUMNS = ["source_url", "day"] + [name for name, _ in SILVER_MEANS]
GOLD_COLUMNS = SILVER_COLUMNS + ["importance"]
SILVER_SCHEMA = "source_url string, day int, " + ", ".join(f"{name} double" for name, _ in SILVER_MEANS)
GOLD_SCHEMA = SILVER_SCHEMA + ", importance double"

# Weights of the importance score: sources count twice as much as tone.
SOURCES_WEIGHT = 2.0
TONE_WEIGHT = 1.0


def silver(bronze: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per (source_url, day): unweighted means skipping nulls.

    URLs are compared as stored and a null URL forms its own group.  The
    aggregation is partial on the map side, so a very hot URL is reduced
    before the shuffle.
    """
    aggs = [F.avg(F.col(src)).alias(name) for name, src in SILVER_MEANS]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return bronze.groupBy("source_url", "day").agg(*aggs)


def score_maxima(silver_df: DataFrame) -> DataFrame:
    """One row: the largest mean sources and the largest absolute mean tone."""
    return silver_df.agg(
        F.max("avg_num_sources").cast("double").alias("max_sources"),
        F.max(F.abs("avg_tone")).cast("double").alias("max_abs_tone"),
    )


def importance(sources: Column, tone: Column, max_sources: Column, max_abs_tone: Column,
               sources_weight: float = SOURCES_WEIGHT, tone_weight: float = TONE_WEIGHT) -> Column:
    """``w_s * s / max_s + w_t * |t| / max_t``; null on a null operand or a zero maximum."""
    s_part = (F.lit(sources_weight) * sources) / F.nullif(max_sources, F.lit(0.0))
    t_part = (F.lit(tone_weight) * F.abs(tone)) / F.nullif(max_abs_tone, F.lit(0.0))
    return s_part + t_part


def gold(silver_df: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Score every silver row against maxima over all of silver.

    The maxima are a scalar subquery (one aggregate job, no join), so no
    window over the whole table and no cross join is needed.
    """
    m = maxima if maxima is not None else score_maxima(silver_df)
    both = m.select(F.struct("max_sources", "max_abs_tone")).scalar()
    return silver_df.withColumn("importance", importance(F.col("avg_num_sources"), F.col("avg_tone"),
                                                         both["max_sources"], both["max_abs_tone"]))
