"""Stream sources and per-batch output helpers shared by the streaming jobs.

Outputs written from ``foreachBatch`` go to ``<table>/batch_id=<n>`` and overwrite only that
folder. A micro-batch re-run after a failure therefore replaces its own earlier attempt, and
readers of earlier batches select ``batch_id < n``, which prunes to whole folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.tables import SCHEMAS


def read_log_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log table as a stream.

    It may be a folder ``<root>/<name>.parquet`` of part files, or files in ``root`` whose names start
    with ``name``. A stream reads folders only, so those are picked out of ``root`` by name.
    """
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if not _is_folder(spark, path, name):
        path, reader = root, reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str, name: str) -> bool:
    try:
        files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    except AnalysisException as error:
        _if_written(error)
        return False
    return not any(file.rsplit("/", 1)[-1] == f"{name}.parquet" for file in files)


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def _if_written(error: AnalysisException) -> None:
    """Raise any error but that of a path to which nothing has been written yet."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def earlier_batches(spark: SparkSession, table_path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty when none were written yet)."""
    try:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])) \
            .parquet(table_path)
    except AnalysisException as error:
        _if_written(error)
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def read_output(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as error:
        _if_written(error)
        return spark.createDataFrame([], schema)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
