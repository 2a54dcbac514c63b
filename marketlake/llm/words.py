"""Words and shingles of many texts at once, as numpy arrays over Arrow string columns.

The functions work on slices of an Arrow batch, so memory depends on the slice and the longest
single text, not on the batch or the table. Words are runs of accepted bytes of the UTF-8 text
after lower-casing A-Z, each with a 64-bit hash; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64)
_GRAM_FACTORS = np.random.default_rng(20250102).integers(1, 1 << 63, 64, dtype=np.uint64) | _U(1)
_powers = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes that belong to words: everything but ASCII white space; letters, digits and non-ASCII.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


class Words(NamedTuple):
    """Words of a slice in text order. ``first`` has each text's first word, then the total."""

    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in one array and where each begins.

    Null counts as empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in runs of rows that hold about ``size`` bytes; long texts stand alone."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for k, n in enumerate(lengths.tolist()):
        if k > at and total + n > size:
            yield texts.slice(at, k - at)
            at, total = k, 0
        total += n
    if at < len(lengths):
        yield texts.slice(at)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> _U(32))
    values = values * _U(0xD6E8FEB86659FD93)
    values = values ^ (values >> _U(32))
    values = values * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


def words_of(texts: pa.Array, accepted: np.ndarray) -> Words:
    """All words of the texts, with their hashes, owners and byte positions."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, np.zeros(len(bounds), np.int64), none, none)
    inside = accepted[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < n]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = bounds[1:][bounds[1:] > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_table(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    first = np.searchsorted(start, bounds)
    return Words(hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first, start, end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, as they are; equal bytes have equal hashes everywhere."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive values, also for runs that cross texts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out += hashes[k : k + count] * _GRAM_FACTORS[k]
    return mix(out)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text and hash, and where each text's begin.

    A text with fewer words than ``width``, but at least one, has its whole sequence as one
    shingle; a text without words has none.
    """
    lengths = np.diff(words.first)
    every = grams(words.hashes, width)
    usable = words.row[: len(every)] == words.row[width - 1 :] if len(every) else np.zeros(0, bool)
    values, owners = [every[usable]], [words.row[: len(every)][usable]]
    for n in range(1, width):
        rows = np.flatnonzero(lengths == n)
        if len(rows):
            values.append(grams(words.hashes, n)[words.first[rows]])
            owners.append(rows)
    value, owner = np.concatenate(values), np.concatenate(owners)
    if len(owners) > 1:
        order = np.argsort(owner, kind="stable")
        value, owner = value[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(lengths) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        value[a:b].sort()
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


_SPACE = ~NON_SPACE
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
_DIGIT = byte_set((0x30, 0x39))
# Ends a run of letters or digits for certain, whatever follows.
_PUNCTUATION = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def pieces_of(texts: pa.Array, lower: bool) -> Words:
    """Cut texts into pieces that split-pattern tokenizers treat independently of each other.

    Cuts fall before white space (which stays with what follows), and between ASCII letters,
    digits and punctuation, except after an apostrophe, which may start a contraction, and after
    ``|`` or ``<``, which may belong to a special token. Non-ASCII characters are never cut from
    their neighbours other than by ASCII white space, and not where they may be white space
    themselves. ``lower`` hashes A-Z like a-z.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, np.zeros(len(bounds), np.int64), none, none)
    before, after = data[:-1], data[1:]
    kind = _KIND[data]
    cut = np.zeros(n, bool)
    cut[1:] = _CUTS[kind[:-1] * 8 + kind[1:]]
    wide = np.flatnonzero((before >= 0x80) & _SPACE[after]) + 1
    if len(wide):
        lead2, lead3 = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        maybe_space = (lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))
        cut[wide[maybe_space]] = False
    cut[bounds[:-1][bounds[:-1] < n]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], n)
    up, down = _power_table(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, bounds)
    return Words(hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first, start, end)


def _piece_rules() -> tuple[np.ndarray, np.ndarray]:
    space, letter, digit, mark, sticky, other = range(6)
    kind = np.full(256, other, np.uint8)
    for accepted, name in ((_SPACE, space), (_LETTER, letter), (_DIGIT, digit), (_PUNCTUATION, mark)):
        kind[accepted] = name
    kind[[ord("'"), ord("|"), ord("<")]] = sticky
    cuts = np.zeros(64, bool)
    for a, b in (
        *((x, space) for x in (letter, digit, mark, sticky, other)),
        *((letter, x) for x in (digit, mark)),
        *((digit, x) for x in (letter, mark)),
        *((mark, x) for x in (letter, digit)),
    ):
        cuts[a * 8 + b] = True
    return kind, cuts


_KIND, _CUTS = _piece_rules()
