"""Raw daily event lines: validation against the fixed schema and typed parsing.

Lines are split on tab only, with no quote handling, so a stray '"' stays
part of its text and cannot swallow the following fields.  A trailing
carriage return belongs to the last field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.dates import leading_file_date
from eventide.schema import EVENT_FIELDS, REQUIRED_FIELDS

FIELD_COUNT = len(EVENT_FIELDS)
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _typed(raw: Column, kind: str) -> Column:
    """A non-empty field in its declared type (null when empty or out of range)."""
    value = F.when(raw != F.lit(""), raw)
    if kind == "string":
        return value
    return value.try_cast(kind)


def _bad_value(raw: Column, kind: str) -> Column:
    if kind in ("int", "bigint"):
        return (raw != F.lit("")) & (~raw.rlike(INTEGER) | raw.try_cast(kind).isNull())
    if kind == "double":
        return (raw != F.lit("")) & ~raw.rlike(DECIMAL)
    return F.lit(False)


def line_reason(line: Column) -> Column:
    """Why a line cannot be loaded: 'field_count', 'bad_value', 'missing_required', or null when valid."""
    parts = _fields(line)
    bad = F.lit(False)
    missing = F.lit(False)
    for i, (name, kind) in enumerate(EVENT_FIELDS):
        raw = _field(parts, i)
        bad = bad | _bad_value(raw, kind)
        if name in REQUIRED_FIELDS:
            missing = missing | (raw == F.lit(""))
    return (F.when(F.size(parts) != FIELD_COUNT, F.lit("field_count"))
            .when(bad, F.lit("bad_value"))
            .when(missing, F.lit("missing_required")))


def with_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.withColumn("reason", line_reason(F.col(line_col)))


def quarantine(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, line_no, reason) of every line that cannot be loaded."""
    return with_reason(lines).where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def parse_valid(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows of the valid lines: 58 typed fields plus file_name and file_date, then the columns in ``keep``."""
    checked = with_reason(lines, line_col).where(F.col("reason").isNull())
    parts = _fields(F.col(line_col))
    return checked.select(
        *[_typed(_field(parts, i), kind).alias(name) for i, (name, kind) in enumerate(EVENT_FIELDS)],
        F.col("file_name"), leading_file_date(F.col("file_name")).alias("file_date"), *keep)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of headerless TSV event files under ``path`` as (file_name, line).

    Lines end at '\\n' only, so a carriage return stays in the last field, as
    in the stored line table.  ``file_name`` is the base name of each file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def scan_events_tsv(spark: SparkSession, path: str, skip_files: int = 0) -> DataFrame:
    """Typed bronze rows of the valid lines of the TSV event files under ``path``.

    The first ``skip_files`` files by name are left out, to go on after those loaded before.
    """
    lines = read_event_files(spark, path)
    if skip_files:
        names = lines.select("file_name").distinct().orderBy("file_name").offset(skip_files)
        lines = lines.join(names, "file_name", "left_semi")
    return parse_valid(lines)
