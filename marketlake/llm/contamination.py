"""Benchmark passages in documents: a containment join that starts from each passage's rarest shingle.

A benchmark item occurs in a document where any ``window`` consecutive words of it do; an item of
fewer words, but not none, is one window as a whole. A document that contains a window contains
all its shingles, so looking up the window's rarest shingle finds every occurrence. The place of
that shingle in the window gives the only place where the window can lie; the words there decide.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables, words
from marketlake.llm.piece_cache import binary_rows
from marketlake.session import scratch_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_WINDOWS = 250_000


class Windows(NamedTuple):
    """Distinct windows of one length, sorted by the shingle that each is found by."""

    key: np.ndarray
    offset: np.ndarray
    words: np.ndarray
    items: list[list[str]]


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct (window, n, words, items): word hashes as binary, and the ids of items with them.

    A null item id is an empty string. Null texts and texts without words have no windows.
    """

    def cut(batches):
        for batch in batches:
            for part in _batch_slices(batch, "text"):
                found = words.words_of(part["text"], words.ALPHANUMERIC)
                ids, rows, lengths = part["item"].to_pylist(), [], np.diff(found.first)
                for row in np.flatnonzero(lengths):
                    own, n = found.hashes[found.first[row] : found.first[row + 1]], int(min(window, lengths[row]))
                    rows += [(ids[row], n, own[k : k + n].tobytes()) for k in range(len(own) - n + 1)]
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                kinds = pa.string(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item", "n", "words"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").alias("text"))
    cuts = items.mapInArrow(cut, "item string, n int, words binary")
    return cuts.groupBy("n", "words").agg(F.collect_set("item").alias("items"))


def _batch_slices(batch: pa.RecordBatch, column: str):
    at = 0
    for part in words.text_slices(batch[column]):
        yield batch.slice(at, len(part))
        at += len(part)


def _shingle_counts(documents: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle, sorted by hash for each width, occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        totals = {width: np.zeros(len(keys), np.int64) for width, keys in shared.value.items()}
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                found = words.words_of(part, words.ALPHANUMERIC)
                for width, keys in shared.value.items():
                    at, _ = _lookup(keys, words.grams(found.hashes, width))
                    totals[width] += np.bincount(at, minlength=len(keys))
        for width, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), width, np.int32)), pa.array(seen), pa.array(total[seen])], ["width", "at", "count"]
            )

    counts = documents.select(F.col("text")).mapInArrow(count, "width int, at long, count long")
    out = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
    for width, own in counts.groupBy("width", "at").agg(F.sum("count").alias("count")).toPandas().groupby("width"):
        out[width][own["at"]] = own["count"]
    return out


def _lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places in the sorted keys of those values that they hold, and the places of these values."""
    bits = _filter(keys)
    maybe = np.flatnonzero(bits[(values >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(keys, values[maybe])
    held = at < len(keys)
    held[held] = keys[at[held]] == values[maybe[held]]
    return at[held], maybe[held]


_filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _filter(keys: np.ndarray) -> np.ndarray:
    """Which leading 20 bits the keys have; most other values are ruled out without a search."""
    if id(keys) not in _filters or _filters[id(keys)][0] is not keys:
        bits = np.zeros(1 << 20, bool)
        bits[(keys >> np.uint64(44)).astype(np.int64)] = True
        if len(_filters) > 64:
            _filters.clear()
        _filters[id(keys)] = keys, bits
    return _filters[id(keys)][1]


def _prefixed(documents: DataFrame, block: DataFrame, shingle: int) -> dict[int, Windows]:
    """The block's windows by their length, each with its rarest shingle and the shingle's offset."""
    rows = block.toPandas()
    shingles, wanted = {}, {}
    for n, own in rows.groupby("n"):
        matrix = np.frombuffer(b"".join(own["words"]), np.uint64).reshape(-1, n)
        width = min(shingle, n)
        every = np.stack([words.grams(matrix[:, k : k + width].reshape(-1), width)[::width] for k in range(n - width + 1)], axis=1)
        shingles[n] = matrix, every, own["items"].tolist()
        wanted[width] = np.union1d(wanted.get(width, np.zeros(0, np.uint64)), every)
    counts, out = _shingle_counts(documents, wanted), {}
    for n, (matrix, every, items) in shingles.items():
        width = min(shingle, n)
        often = counts[width][np.searchsorted(wanted[width], every)]
        possible = np.flatnonzero(often.min(axis=1) > 0)  # a shingle that no document has rules its windows out
        offset = np.lexsort((every[possible], often[possible]), axis=1)[:, 0] if len(possible) else np.zeros(0, np.int64)
        key = every[possible, offset]
        order = np.argsort(key)
        own = possible[order]
        out[n] = Windows(key[order], offset[order], matrix[own], [sorted(items[k]) for k in own])
    return {n: x for n, x in out.items() if len(x.key)}


def _occurrences(found: words.Words, length: int, windows: Windows, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of this length begin, as places in the words, and which windows."""
    first, place = _lookup(windows.key, words.grams(found.hashes, min(shingle, length)))
    repeats = np.searchsorted(windows.key, windows.key[first], side="right") - first
    which = np.repeat(first, repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    start = np.repeat(place, repeats) - windows.offset[which]
    fits = (start >= 0) & (start + length <= len(found.hashes))
    start, which = start[fits], which[fits]
    fits = found.row[start] == found.row[start + length - 1]
    start, which = start[fits], which[fits]
    fits = np.ones(len(start), bool)
    for k in range(length):
        fits &= found.hashes[start + k] == windows.words[which, k]
    return start[fits], which[fits]


_MARKS = "struct<n_words: bigint, n_hit: bigint, hit: binary, items: array<string>>"
_MARKS_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.binary()), ("items", pa.list_(pa.string()))]
)


def _marker(spark: SparkSession, windows: dict[int, Windows], shingle: int):
    """A function of a text and its earlier marks that adds those of these windows."""
    shared = spark.sparkContext.broadcast(windows)

    @F.arrow_udf(_MARKS)
    def mark(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in words.text_slices(texts):
            before, at = earlier.slice(at, len(part)), at + len(part)
            found = words.words_of(part, words.ALPHANUMERIC)
            hit = np.zeros(len(found.hashes), np.uint8)
            held = before.field("hit")
            if held.null_count < len(held):
                hit |= words.text_bytes(held)[0]
            items = [set(x or ()) for x in before.field("items").to_pylist()]
            for length, own in shared.value.items():
                start, which = _occurrences(found, length, own, shingle)
                for k in range(length):
                    hit[start + k] = 1
                for row, window in zip(found.row[start].tolist(), which.tolist(), strict=True):
                    items[row].update(own.items[window])
            n_hit = np.diff(np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))[found.first])
            columns = [pa.array(np.diff(found.first)), pa.array(n_hit), binary_rows(hit, found.first)]
            columns.append(pa.array([sorted(x) for x in items], pa.list_(pa.string())))
            parts.append(pa.StructArray.from_arrays(columns, fields=list(_MARKS_TYPE)))
        return pa.concat_arrays(parts) if parts else pa.array([], _MARKS_TYPE)

    return mark


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    result: str = "contamination",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """All documents with a column ``result`` of what they share with the benchmark.

    It holds ``n_words``; ``n_hit``, the number of words inside occurrences; ``hit``, a byte for each
    word that is 1 where the word lies inside an occurrence of a window; and ``items``, the sorted ids of the items that occur. Words are runs
    of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased. Null texts have
    no words. An existing column of that name is replaced; all others stay as they are.

    The benchmark is searched in blocks of at most about ``block_windows`` windows, so the memory
    of a task and the data sent to it are bounded for a benchmark of any size. The marks are saved
    after each block but the last, so that no task holds the windows of several.
    """
    spark = documents.sparkSession
    cuts = _item_windows(benchmark, window).persist()
    blocks = math.ceil(cuts.count() / block_windows)
    marks: Column = F.lit(None).cast(_MARKS)
    out = documents.withColumn(result, marks)
    for k in range(max(1, blocks)):
        block = cuts.where(F.pmod(F.xxhash64("n", "words"), F.lit(max(1, blocks))) == k)
        mark = _marker(spark, _prefixed(documents, block, shingle), shingle)
        out = out.withColumn(result, mark(F.col("text"), F.col(result)))
        if k < blocks - 1:
            out = tables.saved(out, scratch_path(spark, "contamination"))
    cuts.unpersist()
    return out


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it repeats."""
    documents = tables.read(spark, root, "documents").select("doc_id", "text")
    found = mark_contamination(documents, tables.read(spark, root, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
