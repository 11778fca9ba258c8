"""Comparison helpers: Spark results against DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from eventide.schema import EVENT_COLUMNS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    diffs = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diffs, diffs[:3]


def assert_close_frames(got, want, keys, values, tol=1e-9) -> None:
    """Same keys on both sides and every value within ``tol`` (relative to magnitude)."""
    from pyspark.sql import functions as F
    g = got.select(*keys, *[F.col(v).alias("g_" + v) for v in values])
    w = want.select(*[F.col(k).alias("w_" + k) for k in keys], *[F.col(v).alias("w_" + v) for v in values])
    cond = None
    for k in keys:
        term = g[k].eqNullSafe(w["w_" + k])
        cond = term if cond is None else cond & term
    joined = g.join(w, cond, "full_outer")
    assert got.count() == want.count() == joined.count()
    bad = None
    for v in values:
        gv, wv = F.col("g_" + v), F.col("w_" + v)
        off = (gv.isNull() != wv.isNull()) | (F.abs(gv - wv) > F.lit(tol) * F.greatest(F.lit(1.0), F.abs(wv)))
        bad = off if bad is None else bad | off
    assert joined.where(F.coalesce(bad, F.lit(False))).count() == 0


def event_line(**values) -> str:
    """A raw line of a daily event file; fields not given are empty or the same on every line."""
    fields = {c: "" for c in EVENT_COLUMNS}
    fields.update(global_event_id="1", day="20240801", month_year="202408", year="2024", fraction_date="2024.58",
                  date_added="20240801", source_url="http://u.example/a", event_code="010", avg_tone="-1.5")
    fields.update(values)
    return "\t".join(fields[c] for c in EVENT_COLUMNS)
