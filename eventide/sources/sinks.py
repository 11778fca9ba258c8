"""Writing layers: appends, full overwrites, schema-merging overwrites and CSV exports.

Tables are Parquet folders.  A Parquet overwrite is not atomic, so a plan is
never written over a folder that the same plan reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.sources.tables import path_exists


# Rows of one table partition that one task writes; a larger partition gets several writers.
ROWS_PER_WRITER = 5_000_000


def laid_out_for(df: DataFrame, partition_cols: list[str], spread_key: str | None = None,
                 measured: DataFrame | None = None, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Rows clustered by the table partition columns before a partitioned write.

    An explicit task count (the session's shuffle partitions) keeps the writers
    parallel, and small table partitions share one.  ``measured`` is a cheap table
    with the same rows or more and any of the partition columns: where it has more
    than ``rows_per_writer`` rows for a partition, ``spread_key`` deals that
    partition out to several writers.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in partition_cols]
    if measured is None or spread_key is None:
        return df.repartition(n, *cols)
    keys = [c for c in partition_cols if c in measured.columns]
    large = (measured.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_writer).alias("_writers")).where("_writers > 1")
             .withColumnsRenamed({c: f"_large_{c}" for c in keys}))
    joined = df.join(large, [df[c].eqNullSafe(large[f"_large_{c}"]) for c in keys], "left")
    writer = F.pmod(F.hash(spread_key), F.coalesce("_writers", F.lit(1)))
    return joined.repartition(n, *cols, writer).select(*df.columns)


def stamp(df: DataFrame, column: str, as_of=None) -> DataFrame:
    """Add an audit timestamp: the current time, or ``as_of`` when given."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(column, value)


def existing_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of the table at ``path``, if one with rows is stored there."""
    try:
        return spark.read.parquet(path).schema if path_exists(spark, path) else None
    except AnalysisException:  # a partitioned table without rows has no file to tell its columns
        return None


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the whole table at ``path`` and return it as stored.

    It is read with the schema that was written, so a table without rows reads as empty.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_merging_schema(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the rows of the table at ``path``, keeping columns of the old table
    (as nulls) and accepting new ones; returns the table as stored."""
    old = existing_schema(df.sparkSession, path)
    if old is not None:
        for field in old.fields:
            if field.name not in df.columns:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return overwrite_table(df, path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Writing the same rows again leaves the table unchanged, so a replayed
    batch adds nothing.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Quotes are doubled inside quoted text, and white space is part of the text.
CSV_FORM = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "lineSep": "\n"}


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Export as comma-separated files with a header (a folder of parts).

    A null is an empty field and an empty string is ``""``.  Text may hold line
    breaks, so a file is read back by one task; ``rows_per_file`` bounds its size.
    """
    flat = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            flat = flat.withColumn(field.name, F.to_json(F.col(field.name)))
    flat.write.mode("overwrite").options(**CSV_FORM, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read comma-separated files with a header, as ``export_csv`` writes them, with the given types."""
    # empty fields are read as this mark and then as null; no text can hold it by chance
    mark = uuid.uuid4().hex
    return spark.read.schema(schema).options(**CSV_FORM, multiLine=True, nullValue=mark, mode="FAILFAST").csv(path)
