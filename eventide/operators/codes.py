"""Actor and event codes: the dictionary, per-story code lists and readable descriptions.

Decoding is a join of code chunks to the dictionary, never a driver-side
map: the dictionary side is small and Spark broadcasts it when its measured
size allows, falling back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import NON_WS, UNICODE
from eventide.schema import ACTOR_CODE_COLUMNS, DESCRIPTION_CODE_COLUMNS

# An event code is looked up whole only when it is made of letters and digits.
EVENT_CODE_PATTERN = r"^[\p{L}\p{N}]+\z"
# Actor codes are read three characters at a time.
ACTOR_CHUNK = 3


def code_dictionary(entries: DataFrame) -> DataFrame:
    """One description per code; the entry with the largest entry_no wins (its
    description may be null).  Codes are compared exactly."""
    latest = entries.groupBy("code").agg(F.max(F.struct("entry_no", "description")).alias("_e"))
    return latest.select("code", F.col("_e.description").alias("description"))


def _lookup(keys: DataFrame, dictionary: DataFrame, key_col: str) -> DataFrame:
    """Left-join ``key_col`` to the dictionary; a miss or a null description gives ''."""
    d = dictionary.select(F.col("code").alias("_dict_code"), F.col("description").alias("_dict_desc"))
    joined = keys.join(d, keys[key_col] == d["_dict_code"], "left")
    return joined.withColumn("_text", F.coalesce(F.col("_dict_desc"), F.lit(""))).drop("_dict_code", "_dict_desc")


def actor_chunks(code: Column) -> Column:
    """Three-character chunks of a code whose length is a multiple of 3; null otherwise."""
    return F.when(F.length(code) % ACTOR_CHUNK == 0,
                  F.regexp_extract_all(code, F.lit("(?s)(.{%d})" % ACTOR_CHUNK), 1))


def decode_actor_codes(codes: DataFrame, dictionary: DataFrame, code_col: str = "code") -> DataFrame:
    """(code, decoded): chunk descriptions joined by single spaces; null for a skipped code."""
    chunks = codes.select(code_col, F.posexplode_outer(actor_chunks(F.col(code_col))).alias("_pos", "_chunk"))
    looked = _lookup(chunks, dictionary, "_chunk")
    return looked.groupBy(code_col).agg(
        F.when(F.length(F.col(code_col)) % ACTOR_CHUNK != 0, F.lit(None).cast("string"))
        .otherwise(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_text")))),
            lambda s: s["_text"]), " ")).alias("decoded"))


def decode_event_codes(codes: DataFrame, dictionary: DataFrame, code_col: str = "code") -> DataFrame:
    """(code, decoded): the whole code looked up; null for a code that is not alphanumeric."""
    ok = F.col(code_col).rlike(EVENT_CODE_PATTERN)
    looked = _lookup(codes.withColumn("_key", F.when(ok, F.col(code_col))), dictionary, "_key")
    return looked.select(code_col, F.when(F.col("_key").isNotNull(), F.col("_text")).alias("decoded"))


def distinct_codes_of(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null values of several code columns, as one column ``code``."""
    values = F.array(*[F.col(c) for c in columns])
    return events.select(F.explode(values).alias("code")).where(F.col("code").isNotNull()).distinct()


def code_tokens(events: DataFrame, keys: Sequence[str], order: Sequence[Column],
                columns: Sequence[str] = DESCRIPTION_CODE_COLUMNS) -> DataFrame:
    """Long form of the code lists: (keys, col, token, first) with one row per distinct token
    of each code column in each group, ``first`` being its first position in row order.

    Repeats are folded by a partial aggregation before the shuffle, so a hot
    group costs no more than its distinct tokens.
    """
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    cells = F.array(*[F.struct(F.lit(i).alias("col"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    rows = events.select(*keys, order_struct.alias("_order"), F.inline(cells)).where(F.col("value").isNotNull())
    toks = rows.select(*keys, "_order", "col",
                       F.posexplode(F.regexp_extract_all("value", F.lit(UNICODE + "(" + NON_WS + "+)"), 1))
                       .alias("_tpos", "token"))
    return toks.groupBy(*keys, "col", "token").agg(
        F.min(F.struct(F.col("_order"), F.col("_tpos"))).alias("first"))


def code_arrays(tokens: DataFrame, keys: Sequence[str],
                columns: Sequence[str] = DESCRIPTION_CODE_COLUMNS) -> DataFrame:
    """One row per group with an array per code column, tokens in first-occurrence order."""
    collected = tokens.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("col", "first", "token"))).alias("_t"))
    return collected.select(*keys, *[
        F.transform(F.filter("_t", _in_column(i)), lambda s: s["token"]).alias(c)
        for i, c in enumerate(columns)])


def _in_column(i: int):
    return lambda s: s["col"] == i


def descriptions(tokens: DataFrame, keys: Sequence[str], dictionary: DataFrame,
                 actor_cols: int = len(ACTOR_CODE_COLUMNS)) -> DataFrame:
    """(keys, description) from the long code lists.

    Actor tokens (columns before ``actor_cols``) are decoded chunk by chunk,
    the event column whole; skipped tokens and empty lookups add nothing.
    The words of the decoded text keep their first occurrence only.
    """
    is_actor = F.col("col") < actor_cols
    parts = F.when(is_actor, actor_chunks(F.col("token"))).otherwise(
        F.when(F.col("token").rlike(EVENT_CODE_PATTERN), F.array(F.col("token"))))
    chunks = tokens.select(*keys, "col", "first", F.posexplode(parts).alias("_cpos", "_key"))
    looked = _lookup(chunks, dictionary, "_key")
    text = looked.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("col", "first", "_cpos", "_text"))), lambda s: s["_text"]), " ")
        .alias("_joined"))
    words = F.regexp_extract_all(F.col("_joined"), F.lit(UNICODE + "(" + NON_WS + "+)"), 1)
    return text.select(*keys, F.array_join(F.array_distinct(words), " ").alias("description"))
