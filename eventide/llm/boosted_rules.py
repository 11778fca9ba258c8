"""Quality rules: gradient-boosted trees over document statistics.

The trees are grown here, on histograms of the statistics, and flattened into
numpy arrays of nodes, so that all documents of a batch walk a tree together.
For chosen statistics the score can only fall as the statistic rises: a
document never gains by repeating itself more or by holding more symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import SEPARATORS, WordHashes, covered, window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Each statistic with the direction the score may take as it rises: -1 down only, 0 either.
STATISTICS = {
    "log_words": 0, "mean_word_chars": 0, "symbols_per_char": -1, "dup_lines_per_line": -1,
    "repeated_words": -1, "upper_share": 0, "digit_share": 0, "punctuation_share": 0,
    "distinct_words": 0, "words_per_line": 0,
}


def document_statistics(text: str | None, hashes: WordHashes) -> tuple[list[int], list[float]]:
    """The five counts of ``COUNTS`` and the values of ``STATISTICS`` of one whole text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SEPARATORS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    dup_lines = len(lines) - len(set(lines))
    ids = hashes.of(words)
    windows = window_hashes(ids, REPEAT_WIDTH)
    repeated = 0
    if len(windows):
        _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(sizes[group] > 1)
        if len(starts):
            repeated = int(covered(starts, REPEAT_WIDTH, n).sum())
    chars = max(1, word_chars)
    letters = sum(map(str.isalpha, text)) if not text.isascii() else sum(map(text.count, _LETTERS))
    upper = sum(map(text.count, _UPPER))
    digits = sum(map(text.count, "0123456789"))
    values = [np.log1p(n), word_chars / max(1, n), symbols / chars, dup_lines / max(1, len(lines)),
              repeated / max(1, n), upper / chars, digits / chars, (word_chars - letters - digits) / chars,
              len(np.unique(ids)) / max(1, n) ** 0.75, n / max(1, len(lines))]
    return [n, word_chars, symbols, dup_lines, repeated], values


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _UPPER + _UPPER.lower()


@dataclass
class BoostedTrees:
    """Trees in flat node arrays; a leaf points to itself, so every walk has ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[every, self.feature[node]] > self.threshold[node],
                                self.above[node], self.below[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, directions: list[int], n_trees: int = 60,
                      depth: int = 3, rate: float = 0.2, bins: int = 64, least_rows: int = 20,
                      penalty: float = 1.0) -> BoostedTrees:
    """Boost trees for the logistic loss.

    ``directions`` holds -1, 0 or 1 per column.  A split against its column's
    direction is not taken, and the leaves below a directed split keep to their
    side of the middle value, so the whole score is monotonic in the column.
    With labels of one class only, or none, the score is constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.empty(0)
            for column in rows.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)]
    nodes: list[list[float]] = []  # feature, threshold, below, above, value
    roots = []
    total = np.full(len(labels), base)

    def leaf_value(gradient: float, weight: float, low: float, high: float) -> float:
        return min(high, max(low, gradient / (weight + penalty)))

    def grow(members: np.ndarray, left: int, low: float, high: float) -> int:
        g, h = gradients[members], weights[members]
        value = leaf_value(g.sum(), h.sum(), low, high)
        at = len(nodes)
        nodes.append([0, np.inf, at, at, rate * value])
        if left == 0 or len(members) < 2 * least_rows:
            return at
        best = (1e-6, None, None, None, None)
        for f, c in enumerate(cuts):
            if not len(c):
                continue
            own = binned[f][members]
            gs, hs, ns = (np.cumsum(np.bincount(own, x, len(c) + 1))[:-1] for x in (g, h, None))
            ga, ha = g.sum() - gs, h.sum() - hs
            gain = gs**2 / (hs + penalty) + ga**2 / (ha + penalty) - g.sum()**2 / (h.sum() + penalty)
            lower = np.clip(gs / (hs + penalty), low, high)
            upper = np.clip(ga / (ha + penalty), low, high)
            gain[(ns < least_rows) | (len(members) - ns < least_rows) | (directions[f] * (upper - lower) < 0)] = 0
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], f, k, lower[k], upper[k])
        _, f, k, lower, upper = best
        if f is None:
            return at
        goes_up = binned[f][members] > k
        middle = (lower + upper) / 2
        below = (low, high) if not directions[f] else (low, middle) if directions[f] > 0 else (middle, high)
        above = (low, high) if not directions[f] else (middle, high) if directions[f] > 0 else (low, middle)
        nodes[at][:2] = [f, cuts[f][k]]
        nodes[at][2] = grow(members[~goes_up], left - 1, *below)
        nodes[at][3] = grow(members[goes_up], left - 1, *above)
        return at

    def model() -> BoostedTrees:
        table = np.array(nodes, dtype=float).reshape(-1, 5)
        return BoostedTrees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int),
                            table[:, 3].astype(int), table[:, 4], np.array(roots, dtype=int), depth, base)

    if 0 < labels.sum() < len(labels):
        for _ in range(n_trees):
            chance = 1 / (1 + np.exp(-total))
            gradients, weights = labels - chance, chance * (1 - chance)
            first = len(nodes)
            roots.append(grow(np.arange(len(labels)), depth, -np.inf, np.inf))
            tree = BoostedTrees(*(np.array(x) for x in zip(*nodes)), np.array([first]), depth, 0.0)
            tree.feature, tree.below, tree.above = (x.astype(int) for x in (tree.feature, tree.below, tree.above))
            step = tree.probability(rows)
            total = total + np.log(step / (1 - step))
    return model()


def statistics_column(text: str | Column) -> Column:
    """A struct of ``counts`` and ``statistics`` arrays for each whole text."""
    @F.pandas_udf("counts array<bigint>, statistics array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = [document_statistics(text, hashes) for text in texts]
            yield pd.DataFrame({"counts": [x[0] for x in found], "statistics": [x[1] for x in found]})

    return measure(text)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Fit the trees on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Only the ten statistics of each chosen document reach the process that fits.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))  # at most max_rows ids
            .select("_id", "_label", statistics_column("_text")["statistics"].alias("_values"))
            .limit(2 * max_rows).toPandas().sort_values("_id", kind="stable"))
    values = np.array(rows["_values"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_boosted_trees(values, rows["_label"].to_numpy(dtype=float), list(STATISTICS.values()))


def judged_documents(docs: DataFrame, trees: BoostedTrees, threshold: float = 0.3,
                     text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``rules``: the counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words repeated
    in five-word windows.  ``kept``: the base holds and the trees give at least
    ``threshold``.  Null and empty texts have no words, so they fail the base.
    Any column named ``rules`` is replaced; all others pass unchanged.
    """
    score_type = ", ".join(f"{name} bigint" for name in COUNTS)

    @F.pandas_udf(f"{score_type}, base_failed boolean, score double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = [document_statistics(text, hashes) for text in texts]
            counts = np.array([x[0] for x in found], dtype=np.int64).reshape(-1, len(COUNTS))
            values = np.array([x[1] for x in found], dtype=float).reshape(-1, len(STATISTICS))
            out = pd.DataFrame(counts, columns=list(COUNTS))
            out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                                  | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"]))
            out["score"] = trees.probability(values)
            out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
            yield out

    return docs.withColumn("rules", judge(F.col(text_col)))
