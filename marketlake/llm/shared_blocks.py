"""Repeated passages: delete the runs of lines that an earlier document has too.

A passage is a run of lines with enough words. Each line lies in the shortest passages that start
or end with it, and any longer passage is covered by such short ones. So it is enough to look up
these: each leads to the first document that has it, whatever other lines the two share. That takes
at most two rows for each line, and no pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import tables
from marketlake.llm.near_duplicates import row_key
from marketlake.session import scratch_path

#: Shorter passages stay, such as a heading or a single short phrase.
MIN_BLOCK_WORDS = 10

_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def shortest_runs(words: pa.ListArray, min_words: int) -> pa.ListArray:
    """For each document's word counts by line, the (first, last) lines of its shortest passages.

    These are, for each line, the shortest run of enough words that starts with it, and the
    shortest that ends with it. Each line has a word at least.
    """
    bounds = words.offsets.to_numpy().astype(np.int64)
    bounds, counts = bounds - bounds[0], words.flatten().to_numpy()
    total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    line = np.arange(len(counts))
    document = np.repeat(np.arange(len(words)), np.diff(bounds))
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    first = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    starts, ends = last < bounds[document + 1], first >= bounds[document]
    runs = np.unique(np.stack([np.concatenate([line[starts], first[ends]]), np.concatenate([last[starts], line[ends]])], axis=1), axis=0)
    owner = document[runs[:, 0]]
    places = (runs - bounds[owner][:, None]).astype(np.int32)
    offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([places[:, 0], places[:, 1]], fields=list(_RUNS.value_type)))


def _passages(documents: DataFrame, min_words: int) -> DataFrame:
    """(document, passage, first, last): a hash of each shortest passage, and the lines it spans.

    ``document`` sorts as the documents do: by doc_id, null last, then by content. Blank lines are
    not counted, so they neither match nor part a passage.
    """

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def runs(words: pa.Array) -> pa.Array:
        return shortest_runs(words, min_words)

    document = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("doc_id"), row_key().alias("key"))
    kept = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != "")
    words = F.transform(kept, lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
    rows = documents.select(document.alias("document"), F.transform(kept, lambda x: F.xxhash64(x)).alias("lines"), words.alias("words"))
    rows = rows.select("document", "lines", runs("words").alias("runs"))
    hashed = F.transform("runs", lambda x: F.struct(F.xxhash64(F.slice("lines", x["first"] + 1, x["last"] - x["first"] + 1)).alias("passage"), x["first"].alias("first"), x["last"].alias("last")))
    return rows.select("document", F.inline(hashed))


def repeated_lines(documents: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """(key, places): the lines to delete from a document, counted from 0 without blank lines."""
    passages = tables.saved(_passages(documents, min_words), scratch_path(documents.sparkSession, "document-passages"))
    holders = passages.groupBy("passage").agg(F.min("document").alias("earliest"), F.max("document").alias("latest"))
    found = passages.join(holders.where("earliest <> latest").select("passage", "earliest"), "passage").where("document <> earliest")
    places = F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    return found.groupBy("document.key").agg(places.alias("places"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places among its non-blank ones, in time linear in its length."""
    def left(lines: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(lines) - 1)
        full = F.filter(every, lambda k: F.trim(F.get(lines, k)) != "")
        kept = F.array_except(every, _once(full, lambda at: F.transform(places, lambda k: F.get(at, k))))
        return F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")

    return _once(F.split(text, "\n"), left)


def delete_repeated_blocks(documents: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """The documents without the lines in passages that an earlier one has too.

    "Earlier" is by doc_id. A document of which nothing is left goes; blank lines stay in others.
    n_chars follows the text where there is such a column; all others stay as they are. Null and
    empty texts share nothing and stay. Rows that repeat both id and text are one document, so none
    of them is earlier than the other.
    """
    key, places = tables.free_name(documents, "key"), tables.free_name(documents, "places")
    found = repeated_lines(documents.select("doc_id", "text"), min_words).toDF(key, places)
    joined = documents.withColumn(key, row_key()).join(found, key, "left")
    out = joined.withColumn("text", F.when(F.isnull(places), F.col("text")).otherwise(_without_lines(F.col("text"), F.col(places))))
    out = out.where(F.isnull(places) | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != ""))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.isnull(places), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*documents.columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents after deleting the passages that earlier documents have too."""
    return delete_repeated_blocks(tables.read(spark, root, "documents"))
