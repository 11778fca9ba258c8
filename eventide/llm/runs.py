"""Runs of repeated words: stretches of a text that go on with one period.

A run with period q is a stretch of words in which words q apart are identical and
which no neighbouring word extends.  Its smallest period is the length of its
Lyndon root: the piece of one period that is smaller than all its rotations, under
one of the two orders of words.  The longest Lyndon word that begins at each place
comes from the first phase of a suffix sorter that groups suffixes: groups are
taken from the largest to the smallest, and each piece is hung on the piece before
it.  When a group's turn comes, its pieces are the Lyndon words sought, so no
suffix array is needed.  Roots are then extended to both sides as far as the words
agree.

Only words in stretches of repeated word sequences can lie in a run, and only these
stretches are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import covered, span_hashes

MIN_WORDS, MIN_PERIODS = 24, 3
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place of a sequence of numbers.

    ``order`` holds all places grouped by the piece that begins there, from the
    smallest to the largest piece.  Pieces lie side by side in the sequence; those
    not yet done are linked in ``before``.  The largest group is done next: each row
    of its pieces side by side is hung on the smaller piece before it, and the places
    that grow by equal pieces form a group of their own, behind the group they leave.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable").tolist()
    where = [0] * n
    for at, i in enumerate(order):
        where[i] = at
    cuts = np.flatnonzero(np.diff(np.sort(ranks), prepend=-1)).tolist() + [n]
    first, last, group = cuts[:-1], cuts[1:], [0] * n  # a group's places are order[first:last]
    for g, (a, b) in enumerate(zip(first, last)):
        for i in order[a:b]:
            group[i] = g
    length, before = [1] * n, list(range(-1, n - 1))
    after = list(range(1, n + 1))
    end = n
    while end:
        g = group[order[end - 1]]
        begin = first[g]
        width = length[order[begin]]
        grown: dict[int, list[int]] = {}
        for i in order[begin:end]:
            p = before[i]
            if p >= 0 and group[p] == g:
                continue  # counted with the first of its row
            times, j = 1, after[i]
            while j < n and group[j] == g:
                times, j = times + 1, after[j]
            if p >= 0:
                grown.setdefault(times, []).append(p)
                after[p] = j
            if j < n:
                before[j] = p
        for times in sorted(grown, reverse=True):
            made: dict[int, int] = {}
            for p in grown[times]:
                old = group[p]
                at, to = where[p], last[old] - 1
                other = order[to]
                order[at], order[to], where[other], where[p] = other, p, at, to
                last[old] = to
                new = made.get(old)
                if new is None:
                    new = made[old] = len(first)
                    first.append(to)
                    last.append(to + 1)
                first[new] = to
                group[p] = new
                length[p] += times * width
        end = begin
    return np.array(length, dtype=np.int64)


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two sequences share from their beginning."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        to = min(n, at + step)
        differ = np.flatnonzero(a[at:to] != b[at:to])
        if len(differ):
            return at + int(differ[0])
        at, step = to, 4 * step
    return n


def runs_of(numbers: np.ndarray, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence, by start and then period.

    The length is at least ``min_length`` and ``min_periods`` (2 or more) periods.
    """
    found, n = set(), len(numbers)
    backwards = numbers[::-1]
    for ranks in (numbers, numbers.max(initial=0) - numbers):
        roots = lyndon_lengths(ranks)
        starts = np.arange(n)
        follows = starts + roots
        again = follows < n
        # in a run of two roots or more, the same root follows some root, so at least its first word does
        again[again] &= (numbers[starts[again]] == numbers[follows[again]])
        reached: dict[int, int] = {}
        for i in np.flatnonzero(again).tolist():
            q = int(roots[i])
            if reached.get(q, 0) >= i + q:
                continue  # within a run of this period that is known
            right = i + q + common_extension(numbers[i:], numbers[i + q:])
            left = i - common_extension(backwards[n - i:], backwards[n - i - q:])
            reached[q] = right
            if right - left >= max(min_length, min_periods * q):
                found.add((left, right - left, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_runs(words: list[bytes], min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of the words of a text.

    A run of at least three periods and ``min_length`` words is covered by
    sequences of a third of ``min_length`` words that occur more than once.
    """
    if len(words) < min_length:
        return []
    width = max(1, min_length // 3)
    windows = span_hashes(words, width)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.union1d(order[1:][same], order[:-1][same])
    edges = np.flatnonzero(np.diff(covered(repeated, width, len(words)).astype(np.int8), prepend=0, append=0))
    found = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a >= min_length:
            numbers = np.unique(span_hashes(words[a:b], 1), return_inverse=True)[1]
            found += [(a + start, length, q) for start, length, q in runs_of(numbers, min_length, min_periods)]
    return found


def without_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_WORDS,
                 min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per document: id, ``runs`` (start, length and period in words, from 0) and ``kept_text``.

    A run counts if it has ``min_length`` words and ``min_periods`` periods, three at
    least.  Of each run only the first period stays; ``kept_text`` is all words
    that stay, joined by blanks.  Words are compared as they are.  Null, empty and
    short texts have no runs.  Every row is judged alone, so ids may repeat or be null.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not looked for")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for text in batch["_text"]:
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                runs = text_runs(words, min_length, min_periods)
                stays = np.ones(len(words), bool)
                for start, length, period in runs:
                    stays[start + period:start + length] = False
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                kept.append(b" ".join([w for w, stay in zip(words, stays.tolist()) if stay] if runs else words).decode())
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(found, RUNS), pa.array(kept, pa.string())], ["_id", "runs", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(collapse, f"_id {kind}, runs array<struct<start: long, length: long, period: long>>, kept_text string")
            .withColumnRenamed("_id", id_col))
