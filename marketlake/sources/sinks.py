"""Writers: table snapshots, JDBC tables and JSON report documents.

Parquet has no in-place update, so every change to a stored table is written as a new snapshot
folder. A snapshot is never written over the path it was read from: callers pass a fresh
target, and the caller switches readers to it once the write has succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.history import json_list_report


def write_snapshot(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a complete new table at ``target`` (which must not be a source of ``df``)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def append_rows(stored: DataFrame, added: DataFrame) -> DataFrame:
    """``stored`` with ``added`` rows appended, columns matched by name."""
    return stored.unionByName(added.select(*stored.columns))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Write ``df`` to a JDBC table; ``num_partitions`` bounds concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


# Parts of a report document that are serialized in parallel.
REPORT_FRAGMENTS = 64


def product_statistics_report(stats: DataFrame) -> DataFrame:
    """One row: ``{"statistics": [{"name", "sold", "waiting"}, ...]}``.

    The report holds one element per ordered product and its order is not significant, so it is
    built from fragments serialized in parallel (see
    :func:`marketlake.operators.history.json_list_report`) keyed by a hash of the name.
    """
    keyed = stats.withColumn("_k", F.pmod(F.xxhash64("name"), F.lit(REPORT_FRAGMENTS)))
    return json_list_report(keyed, "statistics", "_k", ["name", "sold", "waiting"])


def category_statistics_report(ranked: DataFrame) -> DataFrame:
    """One row: ``{"statistics": [name, ...]}`` with names in position order."""
    body = ranked.agg(F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("position", "name"))),
                                            lambda s: s["name"])).alias("_names"))
    return body.select(F.concat(F.lit('{"statistics":'), F.coalesce("_names", F.lit("[]")), F.lit("}"))
                       .alias("report"))


def write_report(report: DataFrame, target: str) -> None:
    """Write a one-row report document as a single text file under ``target``."""
    report.coalesce(1).write.mode("errorifexists").text(target)
