"""Catalog files ingested continuously as they land, each file accepted or rejected whole.

The stream's rows are files, not lines, so a file is never divided between micro-batches, and an
empty file is judged too. Each batch is validated with the batch rules of
:mod:`marketlake.operators.catalog` against the stored catalog plus everything earlier batches
added. Names seen on any earlier line block later lines, as in one large upload, so the state
carried between batches is three appended tables (products, categories, names seen) read back
from the output. Progress is in the stream checkpoint; a re-run batch overwrites only its own
output folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.catalog import parse_catalog, upload_catalog
from marketlake.sources.catalog_files import empty_files, literal_path, read_catalog_lines
from marketlake.streaming.common import earlier_batches, read_output, run_available, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILES = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("lines", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("new_products", T.LongType()),
])
PRODUCTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("price", T.DoubleType())])
CATEGORIES = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
NAMES = T.StructType([T.StructField("name", T.StringType())])


def upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files landing in ``folder`` as a stream of (path, length), a row for each file that isn't empty."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path", "length")


def run_catalog_watch(spark: SparkSession, folder: str, products: DataFrame, categories: DataFrame,
                      product_categories: DataFrame, output_root: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the catalog files in ``folder`` that no earlier run has seen; returns all file verdicts so far.

    Files must appear whole, as by a rename. A name counts once: a file that comes again under the name of a
    judged one is left alone.

    Every batch compares its lines with the whole catalog and all names seen before. So one batch takes
    all files that have landed, unless ``max_files_per_trigger`` divides them.
    """
    listed = False
    out = {name: f"{output_root}/{name}" for name in ("files", "products", "categories", "links", "names")}

    def ingest(batch: DataFrame, batch_id: int) -> None:
        nonlocal listed
        judged = earlier_batches(spark, out["files"], batch_id, FILES).select("file")
        # The stream tells which files are new, and some twice if names look like patterns. Their lines are
        # read by many tasks.
        paths = [literal_path(row["path"]) for row in batch.select("path").distinct().collect()]
        found = [read_catalog_lines(spark, paths)] if paths else []
        if not listed:
            # The run's files are fixed before its first batch, which therefore finds all empty ones.
            found.append(empty_files(spark, folder))
            listed = True
        if not found:
            return
        lines = reduce(DataFrame.unionByName, found).join(judged, "file", "left_anti")
        added_products = earlier_batches(spark, out["products"], batch_id, PRODUCTS)
        added_categories = earlier_batches(spark, out["categories"], batch_id, CATEGORIES)
        seen = earlier_batches(spark, out["names"], batch_id, NAMES)
        current_products = products.select("id", "name", "price").unionByName(added_products)
        current_categories = categories.select("id", "name").unionByName(added_categories)
        taken = current_products.select("name").unionByName(seen)
        staged = lines.persist()
        try:
            upload = upload_catalog(staged, current_products, current_categories, taken)
            write_batch(upload.files, out["files"], batch_id)
            write_batch(upload.product_rows(), out["products"], batch_id)
            write_batch(upload.category_rows(), out["categories"], batch_id)
            earlier_links = earlier_batches(spark, out["links"], batch_id,
                                            T.StructType([T.StructField("id", T.LongType()),
                                                          T.StructField("product_id", T.LongType()),
                                                          T.StructField("category_id", T.LongType())]))
            write_batch(upload.link_rows(product_categories.select("id", "product_id", "category_id")
                                         .unionByName(earlier_links)), out["links"], batch_id)
            write_batch(parse_catalog(staged).where(F.col("name").isNotNull()).select("name"),
                        out["names"], batch_id)
        finally:
            staged.unpersist()

    files = upload_stream(spark, folder, max_files_per_trigger)
    query = (files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    run_available(query)
    return read_output(spark, out["files"], FILES)
