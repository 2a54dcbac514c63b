"""Rows without a key are spread over many partitions in a join, and match nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.functions.joins import left_join_nonnull
from marketlake.functions.text import name_key


@pytest.mark.parametrize("key", [lambda k: k, lambda k: name_key(F.concat(F.lit("É"), k.cast("string")))])
def test_null_keys_are_spread(spark, key):
    # A made-up log in which most rows lack the key.
    left = spark.range(4000).select("id", key(F.when(F.col("id") % 10 == 0, F.col("id"))).alias("k"))
    right = spark.range(4000).select(key(F.col("id")).alias("k"), F.lit(1).alias("found"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = left_join_nonnull(left, right, "k")
        rows = joined.select("k", "found", F.spark_partition_id().alias("part")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 4000 and all((r.k is None) == (r.found is None) for r in rows)
    without = [r.part for r in rows if r.k is None]
    assert max(without.count(p) for p in set(without)) < len(without) / 3
