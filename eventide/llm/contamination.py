"""Benchmark decontamination by spaced seeds, in column expressions only.

A seed is a mask over a span of tokens: it hashes the tokens at some positions
and ignores the others, so a changed token goes unnoticed where the mask has a
hole.  Hashes of the benchmark are joined with those of the documents; at each
hit the whole spans are compared token by token, and few enough differences
make it an overlap.  A benchmark item shorter than the span is found by one hash
of all its tokens, so only word for word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 13
#: Positions that each mask reads.  No two share one, so any two changed tokens leave a mask whole.
MASKS = ((0, 3, 6, 9, 12), (1, 4, 7, 10), (2, 5, 8, 11))
BROADCAST_ROWS = 200_000


def token_hashes(text: str | Column) -> Column:
    """One hash per token: letters, marks and digits in lower case, without anything else in the word."""
    text = F.coalesce(text, F.lit(""))  # never null, so no filter needs the tokens before they are made
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}\s]+", "")
    return F.transform(F.array_remove(F.split(bare, r"\s+"), ""), lambda w: F.xxhash64(w))


def seeds(table: DataFrame, tokens: str, masks: Sequence[Sequence[int]], span: int,
          shorter: Sequence[int] = ()) -> DataFrame:
    """``table`` with one row per span and mask: ``at`` (from 1), ``seed``, ``passage`` and ``length``.

    ``passage`` holds the tokens of the span and ``length`` counts those of the
    text.  They stand in place of ``tokens``: all matches of a text are in memory
    at once, so none may carry the whole text.

    Each length in ``shorter`` adds the hashes of all runs of so many tokens.
    Near the end of a text, what reads beyond it has a seed too; comparing the
    tokens tells it from a whole span.

    A shorter text keeps one row without a place, whose seed no whole span has.
    An inner explode would add a filter that cuts every text into tokens again.
    """
    least = min([span, *shorter])
    starts = F.when(F.size(tokens) >= least, F.sequence(F.lit(1), F.size(tokens) - least + 1))
    placed = (table.select("*", F.explode_outer(starts).alias("at"))
              .withColumns({"passage": F.slice(tokens, F.col("at"), span), "length": F.size(tokens)}).drop(tokens))
    hashed = [F.xxhash64(F.lit(i), *[F.get("passage", F.lit(p)) for p in mask]) for i, mask in enumerate(masks)]
    hashed += [F.xxhash64(F.slice("passage", 1, n)) for n in shorter]
    return placed.select("*", F.explode(F.array(*hashed)).alias("seed"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, max_changed: int = 2, span: int = SPAN,
                          masks: Sequence[Sequence[int]] = MASKS, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    Returns the document's id, the item's id, ``first_token`` (from 0) of the
    first shared span in the document, ``spans``, the number of spans shared,
    ``changed``, the fewest tokens changed in one, ``item_tokens``, the item's
    length, and ``whole``, whether the item is all of the document.  A span is
    shared if at most ``max_changed`` of its tokens differ.  An item shorter than a
    span is shared as a whole and unchanged.  Texts without tokens share nothing.
    """
    theirs = (benchmark.select(F.col(item_col).alias("_item"), token_hashes(F.col(item_text_col)).alias("_theirs"))
              .where(F.size("_theirs") > 0).distinct())
    short = theirs.where(F.size("_theirs") < span)
    lengths = sorted(r[0] for r in short.select(F.size("_theirs")).distinct().collect())  # fewer than a span has tokens
    items = (seeds(theirs.where(F.size("_theirs") >= span), "_theirs", masks, span)
             .select("seed", "_item", F.col("passage").alias("_span"), F.col("length").alias("_n")))
    if lengths:
        items = items.union(short.select(F.xxhash64("_theirs"), "_item", "_theirs", F.size("_theirs")))
    if items.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:  # else both sides are shuffled by seed
        items = F.broadcast(items)
    texts = docs.select(F.col(id_col).alias("_doc"), token_hashes(F.col(text_col)).alias("_ours"))
    # no lambda here: the join then stays compiled
    changed = sum(((F.get("passage", F.lit(k)) != F.get("_span", F.lit(k))).cast("int") for k in range(span)), F.lit(0))
    if lengths:
        same = F.slice("passage", 1, F.size("_span")) == F.col("_span")
        changed = F.when(F.size("_span") >= span, changed).when(same, 0)
    # the few spans that remain are counted anew in a step of their own: with the long sum
    # twice in it, the join's code would be too large for the JVM to compile
    differs = F.zip_with(F.slice("passage", 1, F.size("_span")), "_span", lambda a, b: ~a.eqNullSafe(b))
    return (seeds(texts, "_ours", masks, span, lengths).join(items, "seed")
            .where(changed <= max_changed)
            .select("_doc", "_item", "at", "_n", F.size(F.filter(differs, lambda d: d)).alias("changed"),
                    (F.col("length") == F.col("_n")).alias("_equal"))
            .groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_col))
            .agg((F.min("at") - 1).alias("first_token"), F.count_distinct("at").alias("spans"), F.min("changed").alias("changed"),
                 F.max("_n").alias("item_tokens"), F.max(F.col("_equal") & (F.col("changed") == 0)).alias("whole")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_tokens: int = 8, **options) -> DataFrame:
    """``docs`` without the rows whose text shares a passage with the benchmark.

    An item of fewer than ``min_tokens`` tokens, such as a plain "yes", stands in
    many clean texts; it only takes out texts that hold nothing else.  Texts are
    judged, not ids: rows without an id are judged like all others, and a clean
    text stays where another row has its id.
    """
    texts = docs.select(F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("_text"))
    found = (contaminated_passages(texts, benchmark, id_col="_hash", text_col="_text", **options)
             .where((F.col("item_tokens") >= min_tokens) | F.col("whole")).select("_hash").distinct())
    return docs.join(found, F.xxhash64(docs[text_col]) == found["_hash"], "left_anti")
