"""Token ids of whole texts from the ids of their pieces, each encoded once while it is cached."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from marketlake.llm import words

SLOTS = 1 << 21
MOST_PIECES = 1 << 20


class PieceCache:
    """Encodes Arrow string arrays with ``encode``, a function from pieces to their token ids.

    Texts are cut where the tokenizer's split pattern cuts them anyway, so the ids of a text are
    those of its pieces in order. Memory is bounded: the cache starts anew when it is full.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[Sequence[int]]], lower: bool):
        self.encode, self.lower = encode, lower
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.codes = np.zeros(SLOTS, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.start = np.zeros(1 << 16, np.int64)
        self.count = 0

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new pieces; returns their codes."""
        found = self.encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        held, codes = int(self.start[self.count]), np.arange(self.count, self.count + len(pieces))
        self.ids = _grown(self.ids, held + len(flat))
        self.start = _grown(self.start, self.count + len(pieces) + 1)
        self.ids[held : held + len(flat)] = flat
        self.start[codes + 1] = held + np.cumsum(lengths)
        self.count += len(pieces)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.keys[slots], self.codes[slots] = hashes, codes
        # Two new pieces may share a slot: the code must belong to the key that stayed.
        kept = self.keys[slots] == hashes
        self.codes[slots[kept]] = codes[kept]
        return codes

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin."""
        if self.count > MOST_PIECES:
            self._clear()
        found = words.pieces_of(texts, self.lower)
        slots = (found.hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        codes = self.codes[slots].astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != found.hashes)
        if len(missing):
            data = words.text_bytes(texts)[0].tobytes()
            fresh, example, which = np.unique(found.hashes[missing], return_index=True, return_inverse=True)
            spans = zip(found.start[missing[example]].tolist(), found.end[missing[example]].tolist(), strict=True)
            codes[missing] = self._add(fresh, [data[a:b].decode() for a, b in spans])[which]
        begin = self.start[codes]
        lengths = self.start[codes + 1] - begin
        ends = np.concatenate(([0], np.cumsum(lengths)))
        take = np.repeat(begin - ends[:-1], lengths)
        take += np.arange(len(take))
        return self.ids[take], ends[found.first]


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    out = np.zeros(max(size, 2 * len(values)), values.dtype)
    out[: len(values)] = values
    return out


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rows of an Arrow binary column from one array of values and where each row begins."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])
