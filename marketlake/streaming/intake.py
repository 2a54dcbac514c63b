"""Order intake over the request log as a stream, with restartable, exactly-once output.

Each micro-batch is judged with the batch rules of :mod:`marketlake.operators.intake`. Progress
lives in the stream checkpoint; what has been judged lives in the verdict table itself:

* a request_id judged by an earlier batch is dropped (anti join against earlier verdicts,
  restricted to ids at or above the batch's smallest id, which prunes by file statistics);
* new order ids continue after the largest of the stored orders and earlier batches' orders.

A re-run of a batch after a failure overwrites that batch's own output folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.intake import intake_orders
from marketlake.streaming.common import earlier_batches, read_log_stream, read_output, run_available, write_batch

VERDICTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("email", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("order_amount", T.LongType()), T.StructField("order_id", T.LongType()),
])


def run_intake_stream(spark: SparkSession, source_root: str, products: DataFrame, orders: DataFrame,
                      output_root: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                      owner: Column | str | None = None) -> DataFrame:
    """Judge every order request available under ``source_root``; returns all verdicts so far.

    Writes ``verdicts``, ``orders``, ``lines`` and ``escrows`` tables under ``output_root``. ``owner`` is the
    wallet that new escrows pay.
    """
    verdict_path = f"{output_root}/verdicts"
    stored_max = orders.select(F.max("id")).first()[0] or 0

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        requests = batch.dropDuplicates(["request_id"]).persist()
        try:
            lowest = requests.select(F.min("request_id")).first()[0]
            if lowest is None:
                return
            prior = earlier_batches(spark, verdict_path, batch_id, VERDICTS)
            fresh = requests.join(prior.where(F.col("request_id") >= lowest).select("request_id"),
                                  "request_id", "left_anti")
            prior_max = prior.select(F.max("order_id")).first()[0] or 0
            intake = intake_orders(fresh, products, orders,
                                   next_order_id=F.lit(max(stored_max, prior_max) + 1), owner=owner)
            verdicts = intake.verdicts.persist()
            write_batch(verdicts.select(*VERDICTS.fieldNames()), verdict_path, batch_id)
            write_batch(intake.order_rows(), f"{output_root}/orders", batch_id)
            write_batch(intake.lines, f"{output_root}/lines", batch_id)
            write_batch(intake.escrows, f"{output_root}/escrows", batch_id)
            verdicts.unpersist()
        finally:
            requests.unpersist()

    stream = read_log_stream(spark, source_root, "order_requests", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(judge_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    run_available(query)
    return read_output(spark, verdict_path, VERDICTS)
