"""Case- and accent-insensitive string matching, kept inside the JVM.

Whole names are compared, joined and grouped under Spark's ``UNICODE_CI_AI`` collation
(:func:`name_key`). Wildcard terms need a pattern match on part of a name, which collations do not
offer, so there names and terms are mapped to a *fold key* with built-in expressions.

The fold's character map is derived from Unicode data by rule: every letter in the Latin, Greek
and Cyrillic blocks whose compatibility decomposition is one base letter plus combining marks maps
to that base letter, and combining marks are dropped. The collation also merges a few letters that
have no such decomposition; they are listed by hand. It keeps the Cyrillic short i apart.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"

_BLOCKS = (range(0x00C0, 0x0250), range(0x0370, 0x0400), range(0x0400, 0x0530),
           range(0x1E00, 0x1F00))

# Letters without a decomposition that the collation treats as another letter.
EQUAL_LETTERS = {"ø": "o", "đ": "d", "ð": "d", "ħ": "h", "ł": "l", "ŀ": "l", "ґ": "г", "ς": "σ"}
# Ligatures and sharp s, which compare equal to two letters.
EXPANDING_LETTERS = {"æ": "ae", "œ": "oe", "ß": "ss"}
# A letter of its own, although it decomposes into another letter and a mark.
SHORT_I = "й"
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_maps() -> tuple[str, str, dict[str, str]]:
    single, multi = dict(EQUAL_LETTERS), dict(EXPANDING_LETTERS)
    for cp in chain.from_iterable(_BLOCKS):
        low = chr(cp).lower()
        if len(low) != 1 or low == SHORT_I or low in single or low in multi:
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", low) if not unicodedata.combining(c))
        base = EQUAL_LETTERS.get(base, base)
        if base == low or not base.isalpha():
            continue
        if len(base) == 1:
            single[low] = base
        elif base.isascii():
            multi[low] = base
    return "".join(single), "".join(single.values()), multi


FOLD_FROM, FOLD_TO, FOLD_MULTI = _build_maps()
_PY_TABLE = str.maketrans(FOLD_FROM, FOLD_TO, COMBINING_MARKS)


def name_key(col: Column | str) -> Column:
    """The name under a collation in which equality ignores case and accents."""
    return F.collate(F.col(col) if isinstance(col, str) else col, NAME_COLLATION)


def fold_text(value: str) -> str:
    """Fold a Python string exactly as :func:`fold` folds a column."""
    out = value.lower().replace(unicodedata.normalize("NFD", SHORT_I), SHORT_I).translate(_PY_TABLE)
    for letter, base in FOLD_MULTI.items():
        out = out.replace(letter, base)
    return out


def fold(col: Column | str) -> Column:
    """Fold key of a string column, in which parts of names can be found ignoring case and accents."""
    out = F.lower(F.col(col) if isinstance(col, str) else col)
    out = F.replace(out, F.lit(unicodedata.normalize("NFD", SHORT_I)), F.lit(SHORT_I))
    # translate() drops the characters that have no counterpart.
    out = F.translate(out, FOLD_FROM + COMBINING_MARKS, FOLD_TO)
    for letter, base in FOLD_MULTI.items():
        out = F.replace(out, F.lit(letter), F.lit(base))
    return out


def _regex_literal(text: str) -> str:
    return "".join(c if (c.isalnum() and c.isascii()) or not c.isascii() else "\\" + c for c in text)


def like_term_regex(term: str) -> str | None:
    """Regex finding ``%term%`` in a folded name, or ``None`` when the term matches everything.

    Inside the term ``%`` stands for any run of characters, ``_`` for any one character and a
    backslash makes the next character literal. Literal runs are folded like names are.
    """
    if term is None or term == "":
        return None
    parts: list[str] = []
    literal: list[str] = []

    def flush() -> None:
        if literal:
            parts.append(_regex_literal(fold_text("".join(literal))))
            literal.clear()

    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\" and i + 1 < len(term):
            literal.append(term[i + 1])
            i += 2
            continue
        if ch in "%_":
            flush()
            parts.append(".*" if ch == "%" else ".")
        else:
            literal.append(ch)
        i += 1
    flush()
    if all(part == ".*" for part in parts):
        return None
    return "(?s)" + "".join(parts)


def matches_term(name: Column, term: str) -> Column:
    """Whether ``name`` matches ``%term%`` ignoring case and accents (true for an empty term)."""
    regex = like_term_regex(term)
    if regex is None:
        return name.isNotNull()
    return fold(name).rlike(regex)
