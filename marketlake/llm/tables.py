"""Readers of the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table stored under the folder ``root``, as one Parquet file or a folder of them."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def saved(frame: DataFrame, path: str) -> DataFrame:
    """Write the rows once and go on from the files, so that lost executors repeat no work."""
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the frame is called so."""
    taken = {x.lower() for x in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
