"""Dates carried in file names and integer day keys."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path or key ('' for a folder marker)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def leading_file_date(name: Column) -> Column:
    """Date of the ``yyyyMMdd`` that begins a file name, null when it is not a valid date."""
    return F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")


def dotted_file_date(name: Column) -> Column:
    """Date of a base name that starts with exactly eight digits and a dot.

    ``20240801.export.CSV`` gives 2024-08-01; ``201211.csv``, ``_tmp_...`` and
    ``README.txt`` give null, as does an impossible date.
    """
    return F.when(name.rlike(r"^[0-9]{8}\."), leading_file_date(name))


def day_int(d: Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def to_day_int(value: str | date | datetime | int) -> int:
    """A date parameter as the integer ``yyyyMMdd``."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = to_date(value)
    return value.year * 10000 + value.month * 100 + value.day


def to_date(value: str | date | datetime | int) -> date:
    """A date parameter given as ``yyyy-MM-dd``, ``yyyyMMdd``, int or date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    text = str(value)
    if "-" in text:
        return date.fromisoformat(text[:10])
    return date(int(text[:4]), int(text[4:6]), int(text[6:8]))
