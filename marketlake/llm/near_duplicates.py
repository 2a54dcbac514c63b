"""Near-duplicate texts: an exact set join that prunes by the counts of shingles in groups.

A document is the set of its distinct word shingles; two link when their Jaccard similarity
reaches a threshold. The join works in steps that each leave fewer documents:

1. Texts with equal sets form one class and count once from here on.
2. Sets that link share shingles early in any order that all sets keep to. So each set shows only
   the first part of its shingles, the commonest ones last, and stays if enough of them occur in
   the first part of other sets. That takes 32 bits of each shingle, gathered by ranges of
   shingles; a rare false match only keeps a set that drops out later. A passage that very many
   texts share is hardly ever shown, and other texts that don't link show little in common.
3. Of what is left, two sets that link share one of each set's rarest shingles (its prefix). Each
   set is compared with one other for each prefix shingle, which links most near copies. As the
   shingles of a group of copies agree on a few such centres, the pairs stay few.
4. Prefix shingles whose smallest set is the same form a family, with all their sets; copies
   share most of their shingles, so they meet in one family instead of once for each shingle.
   Sets of a family that are not connected yet are points whose coordinates count the shingles in
   hashed groups. A packed R-tree over a family's points finds the pairs whose overlap could
   suffice: two boxes, or points, overlap by at most the summed minima of their coordinates. Each
   point also has a sketch with a bit for each shingle's hash. Sets differ in at least as many
   shingles as their sketches in bits, which rules out most pairs that merely share a long passage.
   The pairs that survive are compared exactly.

Set ids and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables, words
from marketlake.llm.components import connected
from marketlake.llm.piece_cache import binary_rows
from marketlake.session import scratch_path

SHINGLE_WORDS = 5
PERCENT = 75
GROUPS = 128
SKETCH_BITS = 2048
CENTRES = 16
LEAF = 32
BLOCK_ROWS = 4096
SHINGLES_PER_TASK = 3_000_000
#: Per cent of a set's shingles that it shows beyond those in which linked sets may differ.
SHOWN = 10
_CELL_BITS = 20
_CELL_PARTS = 64
_KEY_BITS = 24


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted shingles of all texts, where each text's begin, and the ids of the sets."""
    shingles, bounds = words.shingle_sets(words.words_of(texts, words.NON_SPACE), SHINGLE_WORDS)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(shingles + np.uint64(1)), dtype=np.uint64)))
    ids = words.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return shingles, bounds, ids


_SET = pa.struct([("set_id", pa.int64()), ("n_shingles", pa.int64())])


def _set_column(text: Column) -> Column:
    @F.arrow_udf("struct<set_id: bigint, n_shingles: bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        parts = []
        for part in words.text_slices(texts):
            _, bounds, ids = _sets(part)
            parts.append(pa.StructArray.from_arrays([pa.array(ids.view(np.int64)), pa.array(np.diff(bounds))], fields=list(_SET)))
        return pa.concat_arrays(parts) if parts else pa.array([], _SET)

    return describe(text)


def _shown_in_common(n: str) -> Column:
    """How many shingles a set of n has at least in common with a linked one, among those that both show.

    Linked sets of a and b shingles show at least the first SHOWN per cent of a or b that they share, whichever
    is less, and b is no less than PERCENT per cent of a.
    """
    return F.expr(f"greatest(1, (({PERCENT} * {n} + 99) div 100) * {SHOWN} div 100)")


def _common_cells(documents: DataFrame, total: int) -> np.ndarray:
    """Whether each range of hashes has far more of the ``total`` shingles of all documents than others."""
    # At most one cell in eight has that many.
    many = 8 * total / (1 << _CELL_BITS) + 8

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(1 << _CELL_BITS, "<u4")
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                cells = (_sets(part)[0] >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
                often += np.bincount(cells, minlength=len(often)).astype("<u4")
        # The high bytes, mostly zero, stand together, which makes them small when compressed.
        counts = [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in np.split(often, _CELL_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CELL_PARTS), pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                often = np.frombuffer(counts.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]
                sums[part] = sums.get(part, 0) + often.astype(np.int64)
        for part, often in sums.items():
            cells = np.flatnonzero(often > many) + part * len(often)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32))], ["cell"])

    counted = documents.select("text").mapInArrow(count, "part int, counts binary")
    found = counted.repartition("part").mapInArrow(add, "cell int").toPandas()["cell"]
    common = np.zeros(1 << _CELL_BITS, bool)
    common[found.to_numpy(np.int64)] = True
    return common


def _shared_counts(documents: DataFrame, tasks: int, common: np.ndarray) -> DataFrame:
    """(set_id, shared): in sum, at least as many of the shingles that the set shows as other sets show too."""
    cells = documents.sparkSession.sparkContext.broadcast(common)

    def shown(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles that each set shows, the rare ones first, and where each set's begin."""
        n = np.diff(bounds)
        row = np.repeat(np.arange(len(n)), n)
        last = cells.value[shingles >> np.uint64(64 - _CELL_BITS)]
        shingles = shingles[np.argsort(2 * row + last, kind="stable")]
        length = np.minimum(n, n + PERCENT * -n // 100 + np.maximum(1, SHOWN * n // 100))
        taken = np.arange(len(shingles)) - bounds[:-1][row] < length[row]
        return shingles[taken], np.concatenate(([0], np.cumsum(length)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                shingles, bounds, ids = _sets(part)
                ids, rows = np.unique(ids, return_index=True)
                if not len(shingles):
                    continue
                shingles, bounds = shown(shingles, bounds)
                sizes = np.diff(bounds)[rows]
                taken = np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                shingles, owner = shingles[taken], np.repeat(np.arange(len(rows), dtype=np.uint16), sizes)
                order = np.argsort(shingles)
                shingles, owner = shingles[order], owner[order]
                heads = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
                several = np.diff(np.append(heads, len(shingles))) > 1
                credits = np.bincount(owner[np.repeat(several, np.diff(np.append(heads, len(shingles))))], minlength=len(rows))
                # A shingle that several sets of this slice have goes out once, for no set (the last id, 0).
                shingles, owner = shingles[heads], np.where(several, len(rows), owner[heads]).astype(np.uint16)
                range_of = ((shingles >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
                edges = np.searchsorted(range_of, np.arange(tasks + 1))
                used = np.flatnonzero(np.diff(edges))
                ids, rest = np.append(ids, np.uint64(0)), (shingles & np.uint64(0xFFFFFFFF)).astype("<u4")
                rows_out = []
                for a, b in zip(edges[used].tolist(), edges[used + 1].tolist(), strict=True):
                    here, which = np.unique(owner[a:b], return_inverse=True)
                    rows_out.append((ids[here].tobytes(), which.astype(np.uint16).tobytes(), rest[a:b].tobytes()))
                columns = [pa.array(x, pa.binary()) for x in zip(*rows_out, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype(np.int32)), *columns], ["task", "ids", "owner", "shingles"]
                )
                seen = np.flatnonzero(credits)
                credited = [ids[seen].tobytes()], [credits[seen].astype("<u4").tobytes()], [None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used[:1].astype(np.int32)), *(pa.array(x, pa.binary()) for x in credited)],
                    ["task", "ids", "owner", "shingles"],
                )

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sets, done = [], [], []
        at = 0
        for batch in batches:
            ids, owner, shingles = (batch.column(x) for x in ("ids", "owner", "shingles"))
            for k in range(batch.num_rows):
                own = np.frombuffer(ids[k].as_py(), np.uint64)
                if not shingles[k].is_valid:  # counted by the sender
                    done.append((own, np.frombuffer(owner[k].as_py(), "<u4")))
                    continue
                sets.append(own)
                held.append((np.frombuffer(owner[k].as_py(), np.uint16), np.frombuffer(shingles[k].as_py(), "<u4"), at))
                at += len(own)
        if not held:
            return
        names, number = np.unique(np.concatenate(sets), return_inverse=True)
        # One number for each shingle and its set sorts in place, which halves the memory that a task needs.
        both, end = np.empty(sum(len(x) for _, x, _ in held), np.uint64), 0
        while held:
            own, rest, first = held.pop()
            both[end : end + len(rest)] = rest.astype(np.uint64) << np.uint64(32) | number[own.astype(np.int64) + first].astype(np.uint64)
            end += len(rest)
        both.sort()
        heads = np.flatnonzero(np.concatenate(([True], both[1:] >> np.uint64(32) != both[:-1] >> np.uint64(32))))
        tails = np.append(heads[1:], len(both))
        # Of equal shingles, the first and last differ if several sets have them.
        shared = np.repeat(both[heads] != both[tails - 1], tails - heads)
        often = np.bincount((both[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(names))
        done.append((names[often > 0], often[often > 0]))
        ids, which = np.unique(np.concatenate([x for x, _ in done]), return_inverse=True)
        total = np.bincount(which, np.concatenate([x for _, x in done])).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(total)], ["set_id", "shared"])

    sent = documents.select("text").mapInArrow(send, "task int, ids binary, owner binary, shingles binary")
    return sent.repartitionById(tasks, F.col("task")).mapInArrow(receive, "set_id long, shared long")


def _possible_keys(keys: DataFrame) -> Column:
    """Whether the row_key may be one of ``keys``: its lowest bits are those of one."""
    cell = F.pmod("row_key", F.lit(1 << _KEY_BITS)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")
    found = keys.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(bits).toPandas()
    marked = np.zeros((1 << _KEY_BITS) // 8, np.uint8)
    for part, part_bits in zip(found["part"], found["bits"], strict=True):
        marked[(part - 1) * len(part_bits) : part * len(part_bits)] = np.frombuffer(part_bits, np.uint8)
    marks = keys.sparkSession.sparkContext.broadcast(marked)

    @F.arrow_udf("boolean")
    def possible(row_keys: pa.Array) -> pa.Array:
        cells = row_keys.to_numpy() & ((1 << _KEY_BITS) - 1)
        return pa.array((marks.value[cells >> 3] >> (cells & 7) & 1).astype(bool))

    return possible("row_key")


def _texts_of(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The text of each of the ``keys``, once. Nearly all other texts go before any are shuffled."""
    return documents.where(_possible_keys(keys)).join(keys, "row_key").dropDuplicates(["row_key"]).select("text")


def _points(texts: DataFrame) -> DataFrame:
    """(set_id, n, shingles, counts, sketch) of the texts; counts has a number for each group of shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                shingles, bounds, ids = _sets(part)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                cell = row * GROUPS + (shingles >> np.uint64(40)).astype(np.int64) % GROUPS
                counts = np.bincount(cell, minlength=len(part) * GROUPS).astype("<u4")
                bits = np.zeros(len(part) * SKETCH_BITS, bool)
                bits[row * SKETCH_BITS + (shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64)] = True
                columns = [
                    pa.array(ids.view(np.int64)),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64))),
                    binary_rows(counts, np.arange(len(part) + 1) * GROUPS),
                    binary_rows(np.packbits(bits), np.arange(len(part) + 1) * (SKETCH_BITS // 8)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "shingles", "counts", "sketch"])

    return texts.select("text").mapInArrow(describe, "set_id long, n long, shingles array<long>, counts binary, sketch binary")


def _prefixes(points: DataFrame) -> DataFrame:
    """(set_id, shingle): each set's rarest shingles, as many as any linked set must share one of.

    Those that no other set has come first and are left out, as they join with nothing.
    """
    every = points.select("set_id", "n", F.explode("shingles").alias("shingle"))
    often = every.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    shared = every.join(often, "shingle").groupBy("set_id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("ordered")
    )
    length = F.expr(f"n - ceil({PERCENT} * n / 100) + 1 - (n - size(ordered))")
    return shared.select("set_id", F.explode(F.slice("ordered", 1, F.greatest(length, F.lit(0)).cast("int"))["shingle"]).alias("shingle"))


def _bound(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the overlap that the counts allow could link sets of these sizes."""
    return (100 + PERCENT) * np.minimum(a, b).sum(axis=-1, dtype=np.int64) >= PERCENT * (n_a + n_b)


def _alike(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the sketches differ in few enough bits for sets of these sizes to link."""
    differing = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (n_a + n_b)


def _linked(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that link."""

    @F.arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array, counts_a: pa.Array, counts_b: pa.Array) -> pa.Array:
        x, y = (words.text_bytes(c)[0].view("<u4").reshape(-1, GROUPS) for c in (counts_a, counts_b))
        possible = _bound(x, y, x.sum(axis=1, dtype=np.int64), y.sum(axis=1, dtype=np.int64))
        out = np.zeros(len(a), bool)
        for k in np.flatnonzero(possible).tolist():
            one, two = a[k].values.to_numpy(), b[k].values.to_numpy()
            both = len(np.intersect1d(one, two, assume_unique=True))
            out[k] = 100 * both >= PERCENT * (len(one) + len(two) - both)
        return pa.array(out)

    of_a = points.selectExpr("set_id AS a", "shingles AS shingles_a", "counts AS counts_a")
    of_b = points.selectExpr("set_id AS b", "shingles AS shingles_b", "counts AS counts_b")
    both = pairs.join(of_a, "a").join(of_b, "b")
    return both.where(link("shingles_a", "shingles_b", "counts_a", "counts_b")).select("a", "b")


def _tree_pairs(
    ids: np.ndarray, label: np.ndarray, block: np.ndarray, counts: np.ndarray, sketch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points in different components, and blocks if there are two, whose bounds suffice."""
    order = np.lexsort((counts.sum(axis=1), label, block))
    ids, label, block, counts, sketch = ids[order], label[order], block[order], counts[order], sketch[order]
    n, heads = counts.sum(axis=1, dtype=np.int64), np.arange(0, len(ids), LEAF)
    box, least = np.maximum.reduceat(counts, heads), np.minimum.reduceat(n, heads)
    lowest, highest = np.minimum.reduceat(label, heads), np.maximum.reduceat(label, heads)
    two_blocks = block[0] != block[-1]
    found = []
    for k in range(len(heads)):
        leaves = np.arange(k, len(heads))
        leaves = leaves[(lowest[k] != highest[leaves]) | (highest[k] != lowest[leaves])]
        leaves = leaves[_bound(box[k], box[leaves], least[k], least[leaves])]
        own = np.arange(heads[k], min(heads[k] + LEAF, len(ids)))
        for leaf in leaves.tolist():
            other = np.arange(heads[leaf], min(heads[leaf] + LEAF, len(ids)))
            fits = _bound(counts[own][:, None], counts[other][None], n[own][:, None], n[other][None])
            fits &= (label[own][:, None] != label[other][None]) & (own[:, None] < other[None])
            if two_blocks:
                fits &= block[own][:, None] != block[other][None]
            i, j = np.nonzero(fits)
            i, j = own[i], other[j]
            alike = _alike(sketch[i], sketch[j], n[i], n[j])
            found.append((ids[i[alike]], ids[j[alike]]))
    a, b = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    return np.minimum(a, b), np.maximum(a, b)


def _stars(prefixes: DataFrame) -> DataFrame:
    """Pairs (a, b) of each set with one other, the centre, for each of its prefix shingles.

    The shingles are dealt into CENTRES parts; each part has its own order of the sets, whose first
    is the centre. So a set that doesn't link with one member of a large group meets others.
    """
    order = F.struct(F.xxhash64("set_id", F.pmod("shingle", F.lit(CENTRES))), "set_id")
    centres = prefixes.groupBy("shingle").agg(F.min(order)["set_id"].alias("centre"))
    pairs = prefixes.join(centres, "shingle").where("centre <> set_id")
    return pairs.select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct()


def _families(prefixes: DataFrame) -> DataFrame:
    """(family, set_id): two sets that share a prefix shingle have a family in common."""
    smallest = prefixes.groupBy("shingle").agg(F.min("set_id").alias("family"))
    return prefixes.join(smallest, "shingle").select("family", "set_id").distinct()


def _unconnected_pairs(families: DataFrame, points: DataFrame, connected_sets: DataFrame) -> DataFrame:
    """Pairs of sets that share a family, lie in different components and may link.

    The sets of a very large family are dealt into blocks, and each two blocks meet in one group,
    so that no group holds more than two blocks.
    """
    labels = connected_sets.select(F.col("node").alias("set_id"), "component")
    rows = families.join(labels, "set_id", "left").withColumn("label", F.coalesce("component", "set_id"))
    unfinished = rows.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    unfinished = unfinished.where("low <> high").select("family", "blocks")
    dealt = rows.select("set_id", "family", "label").join(unfinished, "family").join(points.select("set_id", "counts", "sketch"), "set_id")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            groups = rows["group"].to_numpy()
            ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1
            last = int(ends[-1]) if len(ends) else 0
            if last:
                yield pairs_of(rows.slice(0, last), np.concatenate(([0], ends)))
            held = rows.slice(last)
        if held is not None and held.num_rows:
            yield pairs_of(held, np.array([0, held.num_rows]))

    def pairs_of(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        ids, label, block = (rows[x].to_numpy() for x in ("set_id", "label", "block"))
        counts = words.text_bytes(rows["counts"].combine_chunks())[0].view("<u4").reshape(-1, GROUPS)
        sketch = words.text_bytes(rows["sketch"].combine_chunks())[0].view("<u8").reshape(-1, SKETCH_BITS // 64)
        found = [_tree_pairs(*(c[x:y] for c in (ids, label, block, counts, sketch))) for x, y in zip(edges[:-1], edges[1:], strict=True)]
        both = np.unique(np.stack([np.concatenate([x[k] for x in found]) for k in (0, 1)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    grouped = dealt.select(group.alias("group"), "set_id", "label", "block", "counts", "sketch")
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(search, "a long, b long").distinct()


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row for each document: row_key, doc_id, n_shingles, component_id and first.

    ``documents`` needs doc_id and text; words are separated by ASCII white space, A-Z lower-cased.
    component_id is the smallest doc_id that links lead to, the document's own included; first
    marks the document to keep of each component, the one with that id. A document without words,
    or with a null text, links with nothing. Null ids are never a component_id unless a component
    has no other. row_key is ``row_key()`` of the document; repeated rows have the same.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", row_key().alias("row_key"))
    described = documents.select("doc_id", "row_key", _set_column(F.col("text")).alias("set")).select("doc_id", "row_key", "set.*")
    described = tables.saved(described, scratch_path(spark, "shingle-sets"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first")
    classes = described.where("n_shingles > 0").groupBy("set_id").agg(first, F.max("n_shingles").alias("n"))
    classes = tables.saved(classes, scratch_path(spark, "set-classes"))

    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    # A set that has near copies hears from each task that it shows shingles to, so there are no more than needed.
    shown = total * (100 - PERCENT + SHOWN) // 100
    tasks = max(spark.sparkContext.defaultParallelism, -(-shown // SHINGLES_PER_TASK))
    common = _common_cells(documents, total)
    shared = _shared_counts(documents, tasks, common).groupBy("set_id").agg(F.sum("shared").alias("shared"))
    able = classes.join(shared, "set_id").where(F.col("shared") >= _shown_in_common("n"))
    able = tables.saved(able.select(F.col("first.row_key").alias("row_key")), scratch_path(spark, "able-sets"))
    points = tables.saved(_points(_texts_of(documents, able)), scratch_path(spark, "set-points"))

    prefixes = tables.saved(_prefixes(points), scratch_path(spark, "prefixes"))
    links = tables.saved(_linked(_stars(prefixes), points), scratch_path(spark, "links"))
    near = tables.saved(connected(links), scratch_path(spark, "components"))
    # Saved first, as few pairs can then be sent to the points instead of shuffling those.
    possible = tables.saved(_unconnected_pairs(_families(prefixes), points, near), scratch_path(spark, "possible-links"))
    rest = tables.saved(_linked(possible, points), scratch_path(spark, "links"))

    # The remaining links join whole components of the first ones.
    for end in ("a", "b"):
        to = near.select(F.col("node").alias(end), "component")
        rest = rest.join(to, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = tables.saved(connected(rest), scratch_path(spark, "components")).toDF("component", "whole")
    labelled = classes.join(near.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    labelled = labelled.join(joined, "component", "left").select("set_id", "first", F.coalesce("whole", "component").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("chosen"))
    chosen = labelled.join(firsts, "component").select("set_id", "chosen")
    return described.join(chosen, "set_id", "left").select(
        "row_key",
        "doc_id",
        "n_shingles",
        F.when(F.isnull("chosen"), F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("component_id"),
        (F.isnull("chosen") | (F.col("chosen.row_key") == F.col("row_key"))).alias("first"),
    )


def row_key() -> Column:
    """A hash of a document's id and text."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat both id and text count as one document.
    """
    key = tables.free_name(documents, "row_key")
    kept = group_near_duplicates(documents).where("first").select(F.col("row_key").alias(key)).distinct()
    return documents.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of distinct shingles and its group of near duplicates."""
    documents = tables.read(spark, root, "documents")
    return group_near_duplicates(documents).select("doc_id", "n_shingles", "component_id")
