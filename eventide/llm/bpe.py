"""Byte-pair encoding by one pass over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  That token
is found among those the automaton reports as ending there: it is the one that
can stand next to the last token of the prefix before it.  Two tokens can
stand side by side if merging their joined text would never cross the border.
Following the stored tokens backwards from the end gives the encoding, in time
linear in the word, however long it is.

The vocabulary comes from a tokenizer file of the ``tokenizers`` format with a
byte-level BPE model, word-end marks and lower-casing.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEPT_RESULTS = 250_000
KEPT_PAIRS = 1_000_000
ROWS_AT_ONCE = 256
WORD_END = "\0"  # stands for the word-end mark; control bytes have other letters
BASE_RANK = -1
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, spare = [], 0x100
    for byte in range(256):
        letters.append(chr(byte if byte in plain else spare))
        spare += byte not in plain
    return letters


class Kept(dict):
    """Results of a function of one value, kept for the values seen lately."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= KEPT_RESULTS:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PrefixEncoder:
    """Encodes and decodes texts with the vocabulary of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.piece_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids = self.vocab[left], self.vocab[right]
            self.merge_rank[ids] = rank
            self.parts.setdefault(self.vocab[left + right], ids)
        self._spines: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        reached = {i for i in self.vocab.values() if i not in self.parts}
        for token, (left, right) in self.parts.items():  # parts come before the tokens made of them
            if left in reached and right in reached and self._first_crossing(left, right) == self.merge_rank[left, right]:
                reached.add(token)
        for text, token in self.vocab.items():
            if token in reached:
                letters = text.removesuffix(self.end)
                self.automaton.add_word(letters + WORD_END * (letters != text), (len(letters), token))
        self.automaton.make_automaton()
        self._pieces = Kept(self.encode_piece)
        self._chunks = Kept(self.encode_chunk)

    def _spine(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens at one edge while ``token`` is built: (token, rank made, rank merged away)."""
        known = self._spines.get((token, side))
        if known is None:
            known, gone, at = [], NEVER, token
            while at in self.parts:
                made = self.merge_rank[self.parts[at]]
                known.append((at, made, gone))
                at, gone = self.parts[at][side], made
            known.append((at, BASE_RANK, gone))
            self._spines[token, side] = known
        return known

    def _first_crossing(self, left: int, right: int) -> int:
        """The rank of the first merge over the border of two tokens side by side, or NEVER.

        Merges happen in order of rank, and from left to right within a rank: a
        merge inside the left token comes before an equal one over the border.
        """
        first = NEVER
        for a, a_made, a_gone in self._spine(left, 1):
            for b, b_made, b_gone in self._spine(right, 0):
                rank = self.merge_rank.get((a, b))
                if rank is not None and max(a_made, b_made) < rank < a_gone and rank <= b_gone:
                    first = min(first, rank)
        return first

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one word, given as letters for its bytes."""
        n, fits = len(piece), self._fits
        last: list[int | None] = [None] * (n + 1)  # the last token of each prefix
        sizes = [0] * (n + 1)  # and its length
        for at, (length, token) in self.automaton.iter(piece + WORD_END):  # longest first at each end
            stop = at + 1 if at < n - 1 else n
            if at == n - 1 or last[stop] is not None:  # tokens of the middle don't end a word; the last token is unique
                continue
            if length < stop:
                pair = (last[stop - length], token)
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= KEPT_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._first_crossing(*pair) == NEVER
                if not fit:
                    continue
            last[stop], sizes[stop] = token, length
        ids = []
        while n:
            ids.append(last[n])
            n -= sizes[n]
        return tuple(ids[::-1])

    def _encode_plain(self, text: str) -> list[int]:
        if text.isascii():
            pieces = self.piece_pattern.findall(text.lower())
        else:
            pieces = self.piece_pattern.findall("".join(map(str.lower, unicodedata.normalize("NFC", text))))
        ids: list[int] = []
        for piece in pieces:
            if not (piece.isascii() and piece.isprintable()):
                piece = "".join([self.letters[b] for b in piece.encode("utf-8", "replace")])
            ids += self._pieces[piece]
        return ids

    def encode_chunk(self, chunk: bytes) -> tuple[int, ...]:
        """Ids of a stretch of text without white space."""
        text = chunk.decode("utf-8", "replace")
        if not any(mark in text for mark in self.special):
            return tuple(self._encode_plain(text))
        ids: list[int] = []
        for part in self.special_pattern.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null and empty texts have none.  White space has no ids."""
        chunks = (text or "").encode("utf-8", "replace").split()
        return list(chain.from_iterable(map(self._chunks.__getitem__, chunks)))

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by blanks, special tokens included."""
        return " ".join([self.texts[i] for i in ids])


@lru_cache(maxsize=2)
def encoder_of(content: str) -> PrefixEncoder:
    """The encoder of a tokenizer file's content, built once per process."""
    return PrefixEncoder(content)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text",
                      ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of every whole text, and the text decoded from them, in place of the text.

    Null and empty texts give no ids and an empty decoded text.  Columns with
    the two new names are replaced; all others pass unchanged.
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
    passed = [c for c in docs.columns if c not in (text_col, ids_col, decoded_col)]
    kept = docs.select(*[F.col(f"`{c}`") for c in passed], F.col(text_col).alias(ids_col))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encoder.encode(text) for text in part.column(len(passed)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                    names=[*passed, ids_col, decoded_col])

    schema = T.StructType([*kept.schema.fields[:-1], T.StructField(ids_col, T.ArrayType(T.IntegerType())),
                           T.StructField(decoded_col, T.StringType())])
    return kept.mapInArrow(encode, schema)
