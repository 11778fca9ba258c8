"""Words of a text, their hashes and hashes of word windows, in numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return: the separators of ``bytes.split``.
"""

from __future__ import annotations

import numpy as np
import xxhash

SEPARATORS = " \t\n\v\f\r"
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd 64-bit numbers
BLOCK_WORDS = 1 << 16


class WordHashes:
    """64-bit hashes of words.

    Each word is hashed anew: that takes less time than to look up words hashed
    before, and no memory.
    """

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(multiplier: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the multiplier and of its inverse modulo 2**64."""
    known = _powers.get(multiplier)
    if known is None or len(known[0]) < n:
        size = max(4096, 2 * n)
        tables = []
        for factor in (multiplier, pow(multiplier, -1, 1 << 64)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        known = _powers[multiplier] = tuple(tables)
    return known[0][:n], known[1][:n]


def scrambled(values: np.ndarray) -> np.ndarray:
    """The values with all bits mixed (a bijection on 64 bits)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


BYTE_CODES = scrambled(np.arange(1, 257, dtype=np.uint64))


def window_hashes(hashes: np.ndarray, width: int, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """One 64-bit hash per run of ``width`` words, from the hashes of the words.

    Each is a polynomial in the multiplier, taken as a difference of running sums.
    Long sequences are hashed in blocks, with the same result.
    """
    found = np.empty(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for at in range(0, len(found), BLOCK_WORDS):
        block = hashes[at:at + BLOCK_WORDS + width - 1]
        powers, inverses = _power_tables(multiplier, len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * powers, out=sums[1:])
        n = len(block) - width + 1
        found[at:at + n] = scrambled((sums[width:] - sums[:-width]) * inverses[:n])
    return found


def span_hashes(words: list[bytes], width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` words, made from their bytes.

    No single word is looked at, so this is the faster way where words hardly
    repeat.  Long texts are hashed in blocks, with the same result.
    """
    found = []
    for at in range(0, len(words) - width + 1, BLOCK_WORDS):
        joined = np.frombuffer(b" ".join(words[at:at + BLOCK_WORDS + width - 1]), np.uint8)
        gaps = np.flatnonzero(joined == 32)
        ends = np.append(gaps, len(joined))[width - 1:]
        starts = np.append(0, gaps + 1)[:len(ends)]
        powers, inverses = _power_tables(MULTIPLIERS[0], len(joined))
        sums = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[joined] * powers, out=sums[1:])
        found.append(scrambled((sums[ends] - sums[starts]) * inverses[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """True for each of ``n_words`` words inside a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0
