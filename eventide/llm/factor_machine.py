"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is a sparse vector of hashed words, binned structure statistics and
binned metadata.  Every pair of features interacts through short factor
vectors; the sum over all pairs is half the difference between the squared sum
and the sum of squares, so scoring takes time linear in the features present.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import SEPARATORS, WordHashes

WORD_BUCKETS = 1 << 16
BINS = 16
SHAPES = ("size", "word_chars", "symbols", "punctuation", "upper", "digits", "distinct", "line_words",
          "dup_lines", "bars", "doubled")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def features(text: str | None, metadata: Sequence[float | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of one document's features; each index occurs once.

    Words share one unit of length, so long texts do not outweigh their
    structure.  A missing metadata value has a bin of its own.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = max(1, len(words))
    chars = max(1, len(text) - sum(map(text.count, SEPARATORS)))
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    ids = hashes.of(words)
    word_ids, counts = np.unique(ids & np.uint64(WORD_BUCKETS - 1), return_counts=True)
    share = lambda marks: sum(map(text.count, marks)) / chars
    shapes = [np.log2(n) / 16, chars / n / 16, share("#*$%&<>") * 8, share(".,;:!?") * 8, share(_UPPER) * 2,
              share("0123456789") * 4, len(np.unique(ids)) / n, np.log2(1 + n / max(1, len(lines))) / 12,
              1 - len(set(lines)) / max(1, len(lines)), share("|") * 8, float((ids[1:] == ids[:-1]).sum()) / n]
    bins = [min(BINS - 1, int(x * BINS)) for x in shapes]
    bins += [BINS - 1 if x is None or x != x else min(BINS - 2, int(np.log2(1 + max(0.0, float(x))))) for x in metadata]
    fixed = WORD_BUCKETS + BINS * np.arange(len(bins)) + np.array(bins)
    values = np.log1p(counts)
    values = values / max(1e-9, np.sqrt((values**2).sum())) if len(values) else values
    return (np.concatenate([word_ids.astype(np.int64), fixed]),
            np.concatenate([values, np.full(len(fixed), 0.5)]))


@dataclass
class FactorMachine:
    """Weights of single features and factor vectors of their interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        parts = self.factors[indices] * values[:, None]
        pairs = 0.5 * ((parts.sum(0) ** 2).sum() - (parts**2).sum())
        total = self.bias + self.weights[indices] @ values + pairs
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_factor_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int,
                       rank: int = 8, passes: int = 8, rate: float = 0.1, penalty: float = 1e-5,
                       batch: int = 64, seed: int = 7) -> FactorMachine:
    """Minimise the logistic loss by adaptive gradient steps over small batches."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorMachine(float(np.log(share / (1 - share))), np.zeros(n_features, dtype=np.float32),
                          rng.normal(0, 0.05, (n_features, rank)).astype(np.float32))
    seen_w, seen_f, seen_b = np.full(n_features, 1e-4), np.full((n_features, rank), 1e-4), 1e-4
    for _ in range(passes if len(rows) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            indices = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            firsts = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            parts = model.factors[indices] * values[:, None]
            sums = np.add.reduceat(parts, firsts)
            total = (model.bias + np.add.reduceat(model.weights[indices] * values, firsts)
                     + 0.5 * ((sums**2).sum(1) - np.add.reduceat((parts**2).sum(1), firsts)))
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[chosen]
            slope = (error / len(chosen))[owner] * values
            used, where = np.unique(indices, return_inverse=True)
            g_w = np.bincount(where, slope, len(used)) + penalty * model.weights[used]
            steps = slope[:, None] * (sums[owner] - parts)
            g_f = np.stack([np.bincount(where, c, len(used)) for c in steps.T], 1) + penalty * model.factors[used]
            seen_w[used] += g_w**2
            seen_f[used] += g_f**2
            seen_b += error.mean() ** 2
            model.weights[used] -= rate * g_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * g_f / np.sqrt(seen_f[used])
            model.bias -= rate * error.mean() / np.sqrt(seen_b)
    return model


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",),
                           max_rows: int = 8_000, id_col: str = "doc_id", text_col: str = "text",
                           label_col: str = "quality") -> FactorMachine:
    """Fit on at most ``max_rows`` of the labelled documents, chosen by a hash of their id.

    ``metadata`` names numeric columns of ``docs``.  Only sparse features of the
    chosen documents reach the process that fits.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    found = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"),
                         F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>").alias("_meta"))
             .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))  # at most max_rows ids
             .select("_id", "_label", "_text", "_meta"))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            made = [features(t, m, hashes) for t, m in zip(batch["_text"], batch["_meta"])]
            yield pd.DataFrame({"_id": batch["_id"], "_label": batch["_label"],
                                "i": [x[0].astype(np.int32) for x in made],
                                "v": [x[1].astype(np.float32) for x in made]})

    id_type = found.schema["_id"].dataType.simpleString()
    rows = (found.mapInPandas(featurise, f"_id {id_type}, _label double, i array<int>, v array<float>")
            .limit(2 * max_rows).toPandas().sort_values("_id", kind="stable"))
    vectors = [(np.asarray(i, dtype=np.int64), np.asarray(v, dtype=float)) for i, v in zip(rows["i"], rows["v"])]
    return fit_factor_machine(vectors, rows["_label"].to_numpy(dtype=float),
                              WORD_BUCKETS + BINS * (len(SHAPES) + len(metadata)))


def scored_documents(docs: DataFrame, model: FactorMachine, metadata: Sequence[str] = ("n_chars",),
                     score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text.

    Null and empty texts are scored by their structure and metadata alone.  A
    column named ``score_col`` is replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, fixed by WORD_BUCKETS

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes, own = WordHashes(), shared.value
        for texts, meta in batches:
            yield pd.Series([own.score(*features(t, m, hashes)) for t, m in zip(texts, meta)], dtype=float)

    values = F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>")
    return docs.withColumn(score_col, score(F.col(text_col), values))
