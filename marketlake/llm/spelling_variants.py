"""Spelling variants: words that one edit turns into another, grouped under the commonest spelling.

Two words are near if exactly one code point inserted, deleted or replaced turns one into the other.
The pairs come from a join of asymmetric chunks: the longer word gives its two disjoint halves, the
other word the grams of the same lengths, at places shifted by one at most. As the edit touches only
one half, near words share the other, at the same place or one before it. What is joined so is then
verified.

Some halves, such as a common beginning, occur in very many words. Their words aren't paired; the
half that holds the edit is halved again and the words must share one of its halves too. That goes on
until few words share all chunks, or they can only differ in a single place, where no more than the
letters there are can meet. So no pair is lost and none of the groups is large.

Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import tables, words
from marketlake.session import scratch_path

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: Words that are compared pair by pair if they share their chunks; more than these share further chunks.
GROUP = 32
HELD_WORDS = 100_000


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word of ``LEAST_LENGTH`` or more occurs in the texts; null texts have none."""
    run = re.compile(f"[{LETTERS}]{{{LEAST_LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for part in words.text_slices(batch.column(0)):
                for text in pc.ascii_lower(part).to_pylist():
                    held.update(run.findall(text or ""))
                    if len(held) > HELD_WORDS:
                        yield told(held)
                        held.clear()
        yield told(held)

    def told(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halved(rows: DataFrame) -> DataFrame:
    """Rows (word, n, length, low, high), each with either half of the places low to high, and a key.

    ``length`` is that of the longer word of a pair. The key holds all code points but those between
    the places, counted from the front before them and from the back after them.
    """
    middle = F.expr("(low + high) div 2")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    split = rows.withColumn("half", F.explode(halves)).select("word", "n", "length", "half.*").where("low < high")
    return split.withColumn("key", F.expr("xxhash64(length, low, high, left(word, low), right(word, length - high))"))


def near_pairs(counts: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b), once for each two words of ``counts`` that are one edit apart."""
    spark = counts.sparkSession
    rows = counts.withColumn("length", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    rows = rows.select("word", "n", "length", F.lit(0).alias("low"), F.col("length").alias("high"))
    found = []
    while True:
        rows = tables.saved(_halved(rows), scratch_path(spark, "word-chunks"))
        longer = F.max(F.length("word") == F.col("length")).alias("longer")
        shared = rows.groupBy("key").agg(F.count("*").alias("sharing"), longer).where("sharing > 1 AND longer")
        rows = tables.saved(rows.join(shared, "key"), scratch_path(spark, "shared-chunks"))
        few = rows.where(f"sharing <= {GROUP} OR high - low = 1")
        a = few.where("length(word) = length").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
        b = few.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
        both = a.join(b, "key").where("(length(b) < length(a) OR b < a) AND levenshtein(a, b, 1) = 1")
        found.append(tables.saved(both.drop("key"), scratch_path(spark, "near-words")))
        rows = rows.where(f"sharing > {GROUP} AND high - low > 1").drop("key", "sharing", "longer")
        if rows.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each word that has a form, by doubling the steps that each word looks ahead.

    A form is at least twice as common as its word, so the steps end.
    """
    spark = forms.sparkSession
    ahead = forms.selectExpr("word", "form AS root")
    while True:
        ahead = tables.saved(ahead, scratch_path(spark, "word-roots"))
        further = ahead.selectExpr("word AS root", "root AS next")
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that occurs ``LEAST_COUNT`` times or more.

    n_near counts the word's near words, and form is the commonest of them (of equals the first in
    code-point order) if it is at least twice as common as the word, else null. root is where the
    forms lead, the word itself if it has none. ``documents`` needs text; documents that are repeated
    count each time, and without any words the result is empty.
    """
    spark = documents.sparkSession
    counts = tables.saved(word_counts(documents).where(F.col("n") >= LEAST_COUNT), scratch_path(spark, "word-counts"))
    pairs = near_pairs(counts)
    ends = F.array(F.struct(F.col("a").alias("word"), "n_b", "b"), F.struct(F.col("b").alias("word"), F.col("n_a").alias("n_b"), F.col("a").alias("b")))
    near = pairs.select(F.explode(ends).alias("end")).select("end.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("rank"), "b")).alias("best"))
    known = counts.join(best, "word", "left").withColumn("leads", F.expr("-best.rank >= 2 * n"))
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("IF(leads, best.b, NULL)").alias("form"), F.expr("IF(leads, -best.rank, NULL)").alias("form_n"),
    )
    known = tables.saved(known, scratch_path(spark, "word-forms"))
    rooted = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
