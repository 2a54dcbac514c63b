"""Uploaded catalog files as (file, line_no, line) rows, whatever their size.

A file is split on ``\\n`` keeping empty pieces, so a trailing newline yields an empty last line and a
zero-byte file yields one empty line 0, both of which the validator rejects, as the upload format
requires. Carriage returns stay in their lines.

Spark reads a large file in pieces, by many tasks, which don't know how many lines come before
theirs. So the lines are written once with their piece and place in it, and the number of lines in
each piece gives the number of its first one. The reader drops an empty last line and a byte-order
mark; a file's size tells whether it had them.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import saved

BOM = "﻿"
BOM_BYTES = 3


def literal_path(path: str) -> str:
    """The path as readers take it that would else see patterns in it."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _numbered_lines(pieces: DataFrame) -> DataFrame:
    """Lines (path, file, size, block, row, line), in order of ``row`` within a block, with their numbers."""
    pieces = saved(pieces, "catalog-file-lines")
    blocks = pieces.groupBy("path", "file", "block").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    whole, before = Window.partitionBy("path"), Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Each line counts with a newline. What the file has beyond that: -1 if the last one had none, and the mark.
    beyond = F.first("size").over(whole) - F.sum("bytes").over(whole)
    blocks = blocks.select(
        "path", "file", "block", "first_row", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("first_line"),
        F.sum("lines").over(whole).alias("total"), beyond.isin(0, BOM_BYTES).alias("ends_in_newline"),
        (beyond >= BOM_BYTES - 1).alias("marked"))
    line_no = F.col("first_line") + F.col("row") - F.col("first_row")
    line = F.when(F.col("marked") & (line_no == 0), F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    lines = pieces.drop("file").join(blocks, ["path", "block"]).select("file", line_no.alias("line_no"), line.alias("line"))
    last = blocks.where("block = 0 AND ends_in_newline").select("file", F.col("total").alias("line_no"), F.lit("").alias("line"))
    return lines.unionByName(last)


def empty_files(spark: SparkSession, path: str | list[str], pattern: str | None = None) -> DataFrame:
    """(file, line_no, line): the one empty line of each file that line readers give no row for.

    Those are zero-byte files, found from the folder listing by name, and files of a mark alone.
    """
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    try:
        files = reader.load(path)
    except AnalysisException as missing:
        raise FileNotFoundError("Field file is missing.") from missing
    listed = files.inputFiles()
    if not listed:
        raise FileNotFoundError("Field file is missing.")
    names = spark.createDataFrame([(unquote(p.rsplit("/", 1)[-1]),) for p in listed], "file string")
    # The filter on the length goes to the reader, so that it opens no other files.
    filled = files.where(F.col("length") != BOM_BYTES).select("path").unionByName(
        files.where((F.col("length") == BOM_BYTES) & (F.col("content") != F.encode(F.lit(BOM), "UTF-8"))).select("path"))
    filled = filled.select(F.element_at(F.split("path", "/"), -1).alias("file"))
    return names.join(filled, "file", "left_anti").select("file", F.lit(0).cast("bigint").alias("line_no"), F.lit("").alias("line"))


def read_catalog_lines(spark: SparkSession, path: str | list[str], pattern: str | None = None) -> DataFrame:
    """(file, line_no, line) of every file under ``path`` that isn't empty."""
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return _numbered_lines(reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), name.alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")))


def read_catalog_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read every catalog file under ``path`` (optionally matching a glob ``pattern``)."""
    empty = empty_files(spark, path, pattern)
    return read_catalog_lines(spark, path, pattern).unionByName(empty)
