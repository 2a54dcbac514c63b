"""Ranked search for whole texts: the documents that score highest for each item's terms.

Documents are dealt into grids of a few thousand. A grid has a row for each term of the items and a
column for each document, the shortest first; a cell holds what the term adds to the document's score.
The grid is kept as a K2-treap: a quadtree of the cells that aren't empty, each node with the largest
value below it. An item follows the paths of all its terms' rows at once. The largest values at the
nodes of a range of documents add up to a bound for the range, and the ranges of the highest bound are
halved first, until no range that is left can reach the best documents found so far.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Scores are whole
numbers, so they don't depend on how the documents are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm import tables, words
from marketlake.llm.piece_cache import binary_rows
from marketlake.session import scratch_path

BEST = 20
#: Bounds of one grid, and of the item terms that a pass over the documents looks for.
GRID_DOCUMENTS = 8192
GRID_CELLS = 4_000_000
BLOCK_TERMS = 200_000
#: Numbers looked at in one step of an item's search.
STEP = 1 << 14

# Where a child stands among those that a node has, by the node's mask and the quadrant; -1: it has none.
_PLACE = np.array([[bin(mask & ((1 << q) - 1)).count("1") if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


class Grid(NamedTuple):
    """Nodes of all heights; node 0 stands for empty quadrants, the last is the root."""

    value: np.ndarray
    mask: np.ndarray
    first: np.ndarray
    height: int


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The numbers' lowest 32 bits, each moved to twice its place."""
    x = numbers.astype(np.uint64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(kept)
    return x


def build_grid(row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Grid:
    """The quadtree over cells above 0, each given once."""
    height = max(int(row.max()), int(column.max())).bit_length()
    code = _spread(row) << np.uint64(1) | _spread(column)
    order = np.argsort(code)
    code, value = code[order], value[order]
    none = np.zeros(1, np.int64)
    values, masks, firsts, at = [none, value], [none, np.zeros(len(value), np.int64)], [none, np.zeros(len(value), np.int64)], 1
    for _ in range(height):
        above = code >> np.uint64(2)
        heads = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1])))
        masks.append(np.bitwise_or.reduceat(np.int64(1) << (code & np.uint64(3)).astype(np.int64), heads))
        firsts.append(heads + at)
        at += len(code)
        value = np.maximum.reduceat(value, heads)
        values.append(value)
        code = above[heads]
    return Grid(np.concatenate(values), np.concatenate(masks), np.concatenate(firsts), height)


def search_grid(grid: Grid, rows: np.ndarray, times: np.ndarray, least: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores that hold all of the ``best`` highest scores of at least ``least``, ties included."""
    nodes = np.full((1, len(rows)), len(grid.value) - 1)
    bound, height, column = nodes[:, 0] * 0 + np.int64(grid.value[-1]) * times.sum(), np.array([grid.height]), np.zeros(1, np.int64)
    found_columns, found_scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if grid.height == 0:
        return column, bound
    width = max(1, STEP // len(rows))
    top = np.zeros(0, np.int64)
    while len(bound):
        if len(bound) > width:
            chosen = np.argpartition(-bound, width)[:width]
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
        else:
            chosen, rest = slice(None), np.zeros(len(bound), bool)
        under = height[chosen] - 1
        quadrant = 2 * (rows >> under[:, None] & 1)
        own, mask = nodes[chosen], grid.mask[nodes[chosen]]
        halves = []
        for half in (0, 1):
            place = _PLACE[mask, quadrant + half]
            child = np.where(place >= 0, grid.first[own] + place, 0)
            halves.append((grid.value[child] @ times, under, 2 * column[chosen] + half, child))
        new_bound, new_height, new_column, new_nodes = (np.concatenate(x) for x in zip(*halves, strict=True))
        single = (new_height == 0) & (new_bound >= least)
        if single.any():
            found_columns.append(new_column[single])
            found_scores.append(new_bound[single])
            top = np.sort(np.concatenate((top, new_bound[single])))[-best:]
            if len(top) == best:
                least = max(least, int(top[0]))
        open_ranges = (new_height > 0) & (new_bound >= least)
        rest &= bound >= least
        bound, height, column, nodes = (
            np.concatenate((old[rest], new[open_ranges]))
            for old, new in ((bound, new_bound), (height, new_height), (column, new_column), (nodes, new_nodes))
        )
    columns, scores = np.concatenate(found_columns), np.concatenate(found_scores)
    return columns[scores >= least], scores[scores >= least]


def _item_terms(items: DataFrame) -> DataFrame:
    """(item, item_id, terms): a row for each different item, with the hashes of its terms in order."""

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        found = words.words_of(texts, words.ALPHANUMERIC)
        return binary_rows(found.hashes, found.first)

    listed = items.select("item_id", "text").distinct().select(F.xxhash64("item_id", "text").alias("item"), "item_id", terms("text").alias("terms"))
    return listed.where("length(terms) > 0")


def _counted(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, places, times): each document's terms, and how often it has which of the vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n: bigint, places: binary, times: binary>")
    def count(texts: pa.Array) -> pa.Array:
        parts, known = [], shared.value
        for part in words.text_slices(texts):
            found = words.words_of(part, words.ALPHANUMERIC)
            place = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
            mine = known[place] == found.hashes
            cell, times = np.unique(found.row[mine] * len(known) + place[mine], return_counts=True)
            first = np.searchsorted(cell, np.arange(len(part) + 1) * len(known))
            columns = [pa.array(np.diff(found.first)), binary_rows((cell % len(known)).astype("<u4"), first), binary_rows(times.astype("<u4"), first)]
            parts.append(pa.StructArray.from_arrays(columns, ["n", "places", "times"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("places", pa.binary()), ("times", pa.binary())]))

    return documents.select("doc_id", count("text").alias("terms")).select("doc_id", "terms.*").where("n > 0")


def _weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """What each term of the vocabulary weighs: the more, the fewer documents have it."""

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(words.text_bytes(batch.column(0))[0].view("<u4"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "holding"])

    found = counted.select("places").mapInArrow(holding, "place long, holding long").groupBy("place").agg(F.sum("holding").alias("holding"))
    often = np.zeros(size, np.int64)
    for place, held in found.toLocalIterator():
        often[place] = held
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * often + 1))).astype(np.int64)


def _search_block(documents: DataFrame, items: list[Row]) -> DataFrame:
    """(item, doc_id, score): the best documents of each part of the table for these items."""
    spark = documents.sparkSession
    terms = [np.unique(np.frombuffer(x["terms"], np.uint64), return_counts=True) for x in items]
    vocabulary = np.unique(np.concatenate([x for x, _ in terms]))
    counted = tables.saved(_counted(documents, vocabulary), scratch_path(spark, "term-counts"))
    total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    n_documents, n_terms = total["documents"], total["terms"] or 1
    weights = _weights(counted, len(vocabulary), n_documents)
    # Terms of like weight stand side by side, so that the largest value of a few rows says much of each.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(weights, kind="stable")] = np.arange(len(vocabulary))
    asked = [(row_of[np.searchsorted(vocabulary, x)], times) for x, times in terms]
    shared = spark.sparkContext.broadcast((weights, row_of, asked))

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                held.append(part)
                size += int(np.diff(words.text_bytes(part.column("places"))[1]).sum()) // 4
                if 256 * len(held) >= GRID_DOCUMENTS or size >= GRID_CELLS:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, row_of, asked = shared.value
        best = [(np.zeros(0, np.int64), pa.array([], pa.int64())) for _ in asked]
        for table in grids(batches):
            table = table.take(pa.array(np.argsort(table["n"].to_numpy(), kind="stable"))).combine_chunks()
            data, bounds = words.text_bytes(table["places"].combine_chunks())
            place, times = data.view("<u4").astype(np.int64), words.text_bytes(table["times"].combine_chunks())[0].view("<u4").astype(np.int64)
            column = np.repeat(np.arange(table.num_rows), np.diff(bounds) // 4)
            length = 75 + 25 * table["n"].to_numpy() * n_documents // n_terms
            value = weights[place] * (1_000_000_000 * times // (1000 * times + 12 * length[column]))
            if not (value > 0).any():
                continue
            grid = build_grid(row_of[place][value > 0], column[value > 0], value[value > 0])
            ids = table["doc_id"].combine_chunks()
            for k, (rows, repeats) in enumerate(asked):
                scores, documents = best[k]
                least = int(scores[-1]) if len(scores) == BEST else 1
                columns, more = search_grid(grid, rows, repeats, least)
                if len(columns):
                    scores, documents = np.concatenate((scores, more)), pa.concat_arrays([documents, ids.take(pa.array(columns))])
                    both = pa.table([-scores, documents], ["score", "doc_id"])
                    first = pc.sort_indices(both, [("score", "ascending"), ("doc_id", "ascending")], null_placement="at_start")[:BEST]
                    best[k] = scores[first.to_numpy()], documents.take(first)
        item = np.repeat(np.arange(len(asked)), [len(x) for x, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.concat_arrays([x for _, x in best]), pa.array(np.concatenate([x for x, _ in best]))], ["place", "doc_id", "score"]
        )

    found = counted.mapInArrow(search, "place long, doc_id long, score long")
    names = spark.createDataFrame([(k, x["item"]) for k, x in enumerate(items)], "place long, item long")
    return found.join(F.broadcast(names), "place").select("item", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``BEST`` documents of the highest score above 0.

    Equal scores rank by doc_id, null first. Null texts have no terms: such items find nothing and such
    documents aren't found. An item that is repeated is searched once; documents that are repeated rank
    each for themselves. The items' terms are looked for in blocks of about ``BLOCK_TERMS``, each of
    which reads the documents once.
    """
    spark = documents.sparkSession
    asked = tables.saved(_item_terms(items), scratch_path(spark, "item-terms"))
    blocks = -(-(asked.agg(F.sum(F.length("terms"))).first()[0] or 0) // (8 * BLOCK_TERMS))
    if not blocks:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    dealt = (asked.where(F.pmod("item", F.lit(blocks)) == k).collect() for k in range(blocks))
    parts = [_search_block(documents, block) for block in dealt if block]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = F.desc("score"), F.asc("doc_id")
    # First among some of the parts, so that no task gets the rows of all parts for an item.
    found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).where(F.col("rank") <= BEST)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= BEST)
    return found.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that score highest for each benchmark item."""
    return search_documents(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
