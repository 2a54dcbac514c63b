"""Event-log checks that need event order within a key: late client clocks.

"Latest value among earlier events of the same key" is a running maximum. A plain window per key
would sort a hot key's events in one task, so the running maximum is computed in two levels:
events are cut into buckets of consecutive event ids; a window inside each (key, bucket) gives
the maximum among earlier events of the bucket, and a window over one summary row per
(key, bucket) gives the maximum over all earlier buckets. Each window sees at most one bucket's
worth of rows, however large the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import seconds_between

BUCKET_WIDTH = 1 << 16


def max_of_earlier(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                   bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows of the same ``key`` with smaller ``order_col``."""
    staged = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    inside = Window.partitionBy(key, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = staged.groupBy(key, "_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, "_bucket", F.max("_bmax").over(earlier).alias("_prefix"))
    return (staged.withColumn("_inside", F.max(value_col).over(inside))
            .join(prefix, [key, "_bucket"])
            .withColumn(out_col, F.greatest("_inside", "_prefix"))
            .drop("_bucket", "_inside", "_prefix"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Events whose ts is behind the latest ts of an earlier event of the same order text."""
    keyed = events.where(F.col("order_id").isNotNull()).select("event_id", "order_id", "ts")
    with_max = max_of_earlier(keyed, "order_id", "event_id", "ts", "_latest")
    return (with_max.where(F.col("ts") < F.col("_latest"))
            .select("event_id", "order_id", "ts",
                    seconds_between(F.col("ts"), F.col("_latest")).alias("behind_seconds")))
