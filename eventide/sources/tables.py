"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """A table under ``folder`` that was written to its end, if one of the attempts there was."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def stored_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table stored at ``path``, or no rows if nothing is stored there yet.

    The schema is given, so a table that was written without rows reads as empty.
    """
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded events (bronze as stored)."""
    return read_table(spark, data_dir, "news_events")


def preview(df: DataFrame, order: list[str], n: int = 10, skip: int = 0) -> DataFrame:
    """The first n rows in the given order, after ``skip`` of them."""
    return df.orderBy(*order).offset(skip).limit(n)
