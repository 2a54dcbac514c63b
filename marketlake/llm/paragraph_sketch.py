"""Fingerprints that tell which paragraphs differ between two texts: invertible Bloom lookup tables.

A table has three parts; each paragraph's digest goes to one cell of each. A cell keeps how many
digests it got, their exclusive or, and that of their check values. Subtracting two texts' tables
leaves the digests that only one of them has. A cell with a single digest gives it away; taking it
out of its other cells frees more. Where this gets stuck, the comparison is repeated with larger
tables. All of it is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm import tables

PARTS = 3
#: Cells in each part of the fingerprint, and of the larger tables for each small block of digests.
FINGERPRINT_CELLS = 8
LARGER_CELLS = 12, 48
BLOCK_DIGESTS = 8
PEELING_ROUNDS = 8


def paragraphs(text: Column) -> Column:
    """Digests of a text's distinct paragraphs; null has none.

    A paragraph is a line, cut after each sentence that ends at least 40 characters after another.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?])(?<=[^.!?\n]{40}[.!?])\s+"), lambda x: x != "")
    return F.array_distinct(F.transform(parts, lambda x: F.xxhash64(x)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cell_of(digest: Column, part: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, part), F.lit(cells))


def _cell(n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(n.alias("n"), keys.alias("keys"), checks.alias("checks"))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def sketch(digests: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """The table of the digests: an array of cells for each part."""
    zero = F.lit(0).cast("long")
    placed = F.transform(
        digests,
        lambda x: F.struct(
            x.alias("digest"),
            _check(x).alias("check"),
            *(_cell_of(x, F.lit(k), cells).alias(f"at{k}") for k in range(PARTS)),
        ),
    )

    def fill(placed: Column, part: int, place: Column) -> Column:
        return F.aggregate(
            F.filter(placed, lambda x: x[f"at{part}"] == place),
            _cell(zero, zero, zero),
            lambda cell, x: _cell(
                cell["n"] + 1, cell["keys"].bitwiseXOR(x["digest"]), cell["checks"].bitwiseXOR(x["check"])
            ),
        )

    def part(held: Column, k: int) -> Column:
        return F.transform(F.sequence(zero, F.lit(cells - 1).cast("long")), lambda place: fill(held, k, place))

    return _once(placed, lambda held: F.array(*(part(held, k) for k in range(PARTS))))


def peel(one: Column, other: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """The digests that only one of two tables has; null if they can't all be recovered."""

    def subtract(a: Column, b: Column) -> Column:
        return _cell(a["n"] - b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"]))

    left = F.zip_with(one, other, lambda a, b: F.zip_with(a, b, subtract))

    def place_of(x: Column) -> Column:
        keys = x["keys"]
        at = (_cell_of(keys, F.lit(k), cells).alias(f"at{k}") for k in range(PARTS))
        return F.struct(x["n"].alias("n"), keys.alias("keys"), x["checks"].alias("checks"), *at)

    def without(state: Column, single: Column) -> Column:
        def part(k: int) -> Column:
            def rest(cell: Column, place: Column) -> Column:
                return F.aggregate(F.filter(single, lambda x: x[f"at{k}"] == place), cell, subtract)

            return F.transform(state["left"][k], rest)

        return F.when(F.size(single) == 0, state).otherwise(
            F.struct(
                F.array(*(part(k) for k in range(PARTS))).alias("left"),
                F.concat(state["found"], F.transform(single, lambda x: x["keys"])).alias("found"),
            )
        )

    def take_out(state: Column, _: Column) -> Column:
        single = F.filter(F.flatten(state["left"]), lambda x: (F.abs(x["n"]) == 1) & (_check(x["keys"]) == x["checks"]))
        return _once(F.transform(F.array_distinct(single), place_of), lambda x: without(state, x))

    start = F.struct(left.alias("left"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)),
        start,
        take_out,
        lambda state: F.when(~F.exists(F.flatten(state["left"]), lambda x: (x["n"] != 0) | (x["keys"] != 0)), state["found"]),
    )


def differing(one: Column, other: Column, sketch_one: Column, sketch_other: Column) -> Column:
    """How many digests only one of two texts has.

    The fingerprints are peeled first. If they hold too many differences, the digests are dealt
    into small blocks, each compared by a larger table, and by a still larger one if that fails.
    Should the largest fail too, as when digests share all cells, the block's digests decide.
    """
    blocks = F.greatest(F.ceil(F.greatest(F.size(one), F.size(other)) / BLOCK_DIGESTS), F.lit(1)).cast("long")

    def in_block(block: Column) -> Column:
        a, b = (F.filter(x, lambda h: F.pmod(h, blocks) == block) for x in (one, other))
        return _once(F.struct(a.alias("a"), b.alias("b")), lambda x: compared(x["a"], x["b"]))

    def compared(a: Column, b: Column) -> Column:
        tries = (F.array_size(peel(sketch(a, n), sketch(b, n), n)) for n in LARGER_CELLS)
        return F.coalesce(*tries, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))

    larger = F.aggregate(F.sequence(F.lit(0).cast("long"), blocks - 1), F.lit(0), lambda total, k: total + in_block(k))
    return F.coalesce(F.array_size(peel(sketch_one, sketch_other)), larger)


def likeness(one: Column, other: Column, sketch_one: Column, sketch_other: Column) -> Column:
    """Paragraphs that both texts have as a share of all: 1 for equal texts, also without any."""
    total = F.size(one) + F.size(other)
    apart = differing(one, other, sketch_one, sketch_other)
    return F.when(total == 0, 1.0).otherwise(_once(apart, lambda x: (total - x) / (total + x)))


def as_text(cells: Column) -> Column:
    """A fingerprint as text: count, digests and checks of each cell in hexadecimal."""
    return F.array_join(F.transform(F.flatten(cells), lambda x: F.concat_ws(".", F.hex(x["n"]), F.hex(x["keys"]), F.hex(x["checks"]))), " ")


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): the text of the next document by doc_id; the first follows the last.

    Documents are dealt into ranges of doc_id, so each range is ordered by itself. The first
    document of a range is also sent to the range before it, as the end of that one. Only the
    ranges' bounds and first documents' keys pass through the driver. Null ids come first; equal
    ids go by content.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("key", F.xxhash64("doc_id", "text"))
    edges = documents.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    edges = F.lit(sorted(set(edges or [])) or [0])
    shard = F.coalesce(F.array_size(F.filter(edges, lambda edge: edge < F.col("doc_id"))), F.lit(0))
    documents = documents.withColumn("shard", shard)
    order = F.struct(F.isnotnull("doc_id").alias("named"), "doc_id", "key")
    firsts = sorted(documents.groupBy("shard").agg(F.min(order)["key"].alias("key")).collect())
    if not firsts:
        return documents.select("doc_id", "text", F.col("text").alias("next_text"))
    guests = [x for k, first in enumerate(firsts) for x in (F.lit(first["key"]), F.lit(firsts[k - 1]["shard"]))]
    own, also = F.struct("shard", F.lit(False).alias("guest")), F.struct(F.create_map(*guests)[F.col("key")].alias("shard"), F.lit(True).alias("guest"))
    dealt = documents.withColumn("in", F.explode(F.filter(F.array(own, also), lambda x: x["shard"].isNotNull())))
    following = F.lead("text").over(Window.partitionBy("in.shard").orderBy("in.guest", F.isnotnull("doc_id"), "doc_id", "key"))
    return dealt.select("doc_id", "text", "in.guest", following.alias("next_text")).where("NOT guest").drop("guest")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Compare every document's fingerprint with its edited text's and the next document's.

    The edited text has the beginning of the next document in place of the document's second half.
    """
    rows = with_next_text(tables.read(spark, root, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        *(paragraphs(x).alias(name) for x, name in ((F.col("text"), "own"), (edited, "edited"), (F.col("next_text"), "next"))),
    )
    rows = rows.select("*", *(sketch(F.col(x)).alias(f"{x}_cells") for x in ("own", "edited", "next")))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own_cells")).alias("fingerprint"),
        as_text(F.col("edited_cells")).alias("edited_fingerprint"),
        *(
            likeness(F.col("own"), F.col(x), F.col("own_cells"), F.col(f"{x}_cells")).alias(f"near_{x}")
            for x in ("edited", "next")
        ),
    )
