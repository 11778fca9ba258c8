"""Feeds without a declared schema: column names by position or header, and types found from the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.schema import EVENT_COLUMNS

# From the narrowest to the widest; each also holds the values of those before it.
TYPES = ("int", "bigint", "double", "string")
WHOLE = r"-?(0|[1-9][0-9]*)"
NUMBER = WHOLE + r"(\.[0-9]+)?([eE]-?[0-9]+)?"


def feed_rows(lines: DataFrame) -> DataFrame:
    """(feed, names, values) of every landed line that can be read.

    Event files have no header and the columns of the event table; in the other
    feeds the first line of each member names the columns, and gives a row without
    values.  Lines with another number of fields, or with damaged text, are left out.
    """
    member = ["feed", "url", "volume", "member"]
    split = lines.select(*member, "line_no", F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1).alias("values"),
                         F.contains("line", F.lit("�")).alias("damaged"))
    headed = split.where("feed <> 'events'")
    headers = headed.where("line_no = 1").select(*member, F.col("values").alias("names"))
    rows = (headed.where("line_no > 1").join(headers, member)
            .unionByName(split.where("feed = 'events'").withColumn("names", F.array(*map(F.lit, EVENT_COLUMNS)))))
    readable = rows.where((F.size("names") == F.size("values")) & ~F.col("damaged")).select("feed", "names", "values")
    known = headers.select("feed", "names").unionByName(rows.where("feed = 'events'").select("feed", "names")).distinct()
    return readable.unionByName(known, allowMissingColumns=True)


def type_of(value: Column) -> Column:
    """Place in ``TYPES`` of the first type that holds a value; null for an empty one."""
    whole = value.rlike("^" + WHOLE + r"\z")
    return (F.when(F.coalesce(value, F.lit("")) == "", None)
            .when(whole & value.try_cast("int").isNotNull(), 0).when(whole & value.try_cast("bigint").isNotNull(), 1)
            .when(~whole & value.rlike("^" + NUMBER + r"\z"), 2).otherwise(3))


def column_types(rows: DataFrame) -> DataFrame:
    """(feed, column_name, type, n_values): the first type that holds all values of a column.

    Columns without values are strings.  Further rows can only widen a type.
    """
    cells = rows.select("feed", F.explode(F.arrays_zip("names", F.coalesce("values", F.transform("names", lambda n: F.lit(""))).alias("values"))).alias("c"))
    widest = F.coalesce(F.max(type_of(F.col("c.values"))), F.lit(len(TYPES) - 1))
    return (cells.groupBy("feed", F.col("c.names").alias("column_name"))
            .agg(F.get(F.array(*map(F.lit, TYPES)), widest).alias("type"), F.count_if(F.col("c.values") != "").alias("n_values")))


def typed_table(rows: DataFrame, types: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed as a table with the types found; fields that are empty or not in a row are null."""
    columns = types.where(F.col("feed") == feed).orderBy("column_name").collect()  # one row per column
    value = lambda name: F.get("values", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    return (rows.where((F.col("feed") == feed) & F.col("values").isNotNull())
            .select(*[F.nullif(value(c.column_name), F.lit("")).cast(c.type).alias(c.column_name) for c in columns]))
