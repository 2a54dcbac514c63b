"""Dense ids and running totals over a whole table in a stated order, without a single-task sort.

A global window moves every row into one task, and ``monotonically_increasing_id`` is neither
dense nor stable. Instead rows are cut into ordered buckets (the first numeric order column
divided by a bucket width, within the columns before it), numbered or summed inside each bucket by
a window partitioned on the bucket, and shifted by what all earlier buckets add up to. The offsets
are joined back on the bucket columns, which is the same clustering the window needs, so the join
and the window share one shuffle of the rows.

Numeric buckets are few, and one window adds them up. Where text comes first in the order, as with
file names, there may be very many; their counts are then cut into ranges, added up inside each
range, and only the totals of the ranges are carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marketlake.session import saved

DEFAULT_BUCKET_WIDTH = 1 << 20


def _bucketed(df: DataFrame, order_cols: list[str], bucket_width: int) -> tuple[DataFrame, list[str]]:
    first = next(k for k, name in enumerate(order_cols) if isinstance(df.schema[name].dataType, IntegralType))
    staged = df.withColumn("_bucket", F.floor(F.col(order_cols[first]) / F.lit(bucket_width)))
    return staged, [*order_cols[:first], "_bucket"]


def _sum_before(*order: str) -> Column:
    return F.coalesce(F.sum("_n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _offsets(buckets: DataFrame, bucket_cols: list[str]) -> DataFrame:
    """(bucket columns, _offset): the sum of ``_n`` over all earlier buckets."""
    if bucket_cols == ["_bucket"]:
        return buckets.select("_bucket", _sum_before("_bucket").alias("_offset"))
    ranges = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(buckets.repartitionByRange(ranges, *bucket_cols).withColumn("_range", F.spark_partition_id()), "id-ranges")
    carried = ranged.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", _sum_before("_range").alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so the broadcast is as small as the number of partitions.
    return (ranged.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
            .join(F.broadcast(carried), "_range")
            .select(*bucket_cols, (F.col("_inside") + F.col("_carried")).alias("_offset")))


def consecutive_ids(df: DataFrame, order_cols: list[str], start: Column | int, id_col: str,
                    bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely and at least one must be integral. ``start``
    may be a literal or a column holding the same value on every row (for example the largest
    stored id plus one, joined in as a one-row table).
    """
    staged, bucket_cols = _bucketed(df, order_cols, bucket_width)
    offsets = _offsets(staged.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n")), bucket_cols)
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (staged.join(offsets, bucket_cols, "inner")
            .withColumn(id_col, (start_col + F.col("_offset")
                                 + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_bucket", "_offset"))


def running_total(df: DataFrame, order_cols: list[str], value: Column, start: Column | int, total_col: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``total_col``: ``start`` plus ``value`` of this row and all before it in ``order_cols`` order.

    The columns and ``start`` are as in :func:`consecutive_ids`; ``value`` is a whole number.
    """
    staged, bucket_cols = _bucketed(df.withColumn("_value", value), order_cols, bucket_width)
    offsets = _offsets(staged.groupBy(*bucket_cols).agg(F.sum("_value").alias("_n")), bucket_cols)
    within = Window.partitionBy(*bucket_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (staged.join(offsets, bucket_cols, "inner")
            .withColumn(total_col, (start_col + F.col("_offset") + F.sum("_value").over(within)).cast("bigint"))
            .drop("_bucket", "_offset", "_value"))
