"""A shop's tables in versions: a change to several tables becomes visible as a whole or not at all.

Parquet tables can't be changed in place, and writing several of them takes a while. So a change
writes its tables to new folders that nobody reads yet. Then it adds one row to the shop's log of
versions, which names the folder of every table. That row is a single file, which appears at once.
Readers look for the newest row and find all new tables or all old ones; what a stopped run leaves
behind is never read. One change is written at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "version bigint, tables map<string,string>"


def newest_version(spark: SparkSession, shop: str) -> tuple[int, dict[str, str]]:
    """The number of the shop's newest version and the folder of each of its tables; 0 and none before the first."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).json(f"{shop}/versions/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = log.agg(F.max(F.struct("version", F.to_json("tables").alias("tables"))).alias("newest"))
    found = newest.select("newest.version", F.from_json("newest.tables", "map<string,string>").alias("tables")).first()
    return found["version"] or 0, found["tables"] or {}


def read_version(spark: SparkSession, shop: str) -> dict[str, DataFrame]:
    """All tables of the shop's newest version."""
    return {name: spark.read.parquet(path) for name, path in newest_version(spark, shop)[1].items()}


class Change:
    """New snapshots of some tables, which readers see together once they are published."""

    def __init__(self, spark: SparkSession, shop: str) -> None:
        self._spark, self._shop = spark, shop
        self._folder = f"{shop}/tables/{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table's new snapshot and return it as read from its files."""
        path = f"{self._folder}/{name}.parquet"
        table.write.option("compression", "zstd").parquet(path)
        self._written[name] = path
        return self._spark.read.schema(table.schema).parquet(path)

    def publish(self) -> int:
        """Make the written tables the current ones; the shop's other tables stay as they are."""
        version, tables = newest_version(self._spark, self._shop)
        row = self._spark.createDataFrame([(version + 1, tables | self._written)], VERSION_SCHEMA)
        row.coalesce(1).write.json(f"{self._shop}/versions/{version + 1}-{uuid.uuid4().hex[:8]}")
        return version + 1
