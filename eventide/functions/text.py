"""Text normalisation, tokens and sentences as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode white space plus U+001C-U+001F.
WS = r"[\s\x{1C}-\x{1F}]"
NON_WS = r"[^\s\x{1C}-\x{1F}]"
UNICODE = "(?U)"

# Symbols that topic-model cleaning replaces by a space.  ASCII: ! " # $ % & ( ) * + , - . / : ; = ? @ [ ] | ~
# and newline (kept: ' _ < > { } \ ^ and backtick).  Other code points, in hex:
# 00A0 00A1 00AE 00BF 0336 200A 200B 2013 2014 2018 201C 201D 2022 2026 2192 2705 2713 2714 274C
# 2764 2B07 FE0F 1F1F8 1F1FA 1F308 1F355 1F393 1F3A4 1F3A7 1F3E1 1F3FB-1F3FF 1F423 1F440
# 1F447-1F449 1F44D-1F44F 1F478 1F47F 1F481 1F4A8 1F4AA 1F4DA 1F5FD 1F682 1F914 1F916.
SYMBOL_CODE_POINTS = (
    "00A0 00A1 00AE 00BF 0336 200A 200B 2013 2014 2018 201C 201D 2022 2026 2192 2705 2713 2714 274C "
    "2764 2B07 FE0F 1F1F8 1F1FA 1F308 1F355 1F393 1F3A4 1F3A7 1F3E1 1F3FB 1F3FC 1F3FD 1F3FE 1F3FF "
    "1F423 1F440 1F447 1F448 1F449 1F44D 1F44E 1F44F 1F478 1F47F 1F481 1F4A8 1F4AA 1F4DA 1F5FD "
    "1F682 1F914 1F916"
).split()
SYMBOL_ASCII = '!"#$%&()*+,-./:;=?@[]|~\n'


def _symbol_class() -> str:
    ascii_part = "".join("\\" + c if c in "[]\\-^" else ("\\n" if c == "\n" else c) for c in SYMBOL_ASCII)
    others = "".join(f"\\x{{{cp}}}" for cp in SYMBOL_CODE_POINTS)
    return f"[{ascii_part}{others}]"


SYMBOLS = _symbol_class()


def clean_text(text: Column) -> Column:
    """Normalise text for topic modelling.

    Lower-case; delete http(s) URLs; fold each run of Unicode digits to '0';
    turn U+2019 into an apostrophe; blank the listed symbols; collapse white
    space to single spaces; trim.  Null stays null.
    """
    t = F.lower(text)
    t = F.regexp_replace(t, UNICODE + r"https?://" + NON_WS + "+", "")
    t = F.regexp_replace(t, UNICODE + r"\d+", "0")
    t = F.regexp_replace(t, "’", "'")
    t = F.regexp_replace(t, SYMBOLS, " ")
    t = F.regexp_replace(t, UNICODE + WS + "+", " ")
    return F.trim(t)


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null stays null."""
    return F.regexp_extract_all(text, F.lit(UNICODE + "(" + NON_WS + "+)"), 1)


def collapse_whitespace(text: Column) -> Column:
    """White-space runs made one space, then trimmed."""
    return F.trim(F.regexp_replace(text, UNICODE + WS + "+", " "))


# A sentence starts at a non-white-space character and ends at the first '.', '!'
# or '?' followed by white space or the end of the text, which may be that character,
# or else at the last non-white-space character of the text.
_STOP = r"[.!?](?=" + WS + r"|\z)"
SENTENCE_PATTERN = r"(?sU)(" + _STOP + "|" + NON_WS + r".*?(?:" + _STOP + r"|(?=" + WS + r"*\z)))"


def sentences(text: Column) -> Column:
    """The sentences of a text, in order, each kept exactly as written."""
    return F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 1)
