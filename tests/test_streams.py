"""Streaming jobs equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlake.operators import lifecycle as lc
from marketlake.plans import lifecycle as lifecycle_jobs
from marketlake.plans import streams as stream_jobs
from marketlake.sources.tables import read_table
from marketlake.streaming import lifecycle as lifecycle_streams
from marketlake.streaming.intake import run_intake_stream
from marketlake.streaming.lifecycle import live_product_sales, run_lifecycle_stream


def _split(spark, root, table, key, folder, parts):
    """Write ``table`` as ``parts`` files cut by ranges of ``key`` (arrival order)."""
    df = read_table(spark, root, table)
    hi = df.select(F.max(key)).first()[0]
    step = hi // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = df.where((F.col(key) >= i * step) & (F.col(key) < (i + 1) * step))
        chunk.toPandas().to_parquet(os.path.join(folder, f"{table}-{i:03d}.parquet"), index=False,
                                    coerce_timestamps="us")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_lifecycle_stream_restarts_to_the_batch_result(spark, small_dir, scratch):
    first, second = os.path.join(scratch, "all"), os.path.join(scratch, "landing")
    _split(spark, small_dir, "lifecycle_events", "event_id", first, 4)
    os.makedirs(second)
    files = sorted(os.listdir(first))
    for name in files[:2]:
        os.link(os.path.join(first, name), os.path.join(second, name))
    orders, escrows = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "escrows")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_lifecycle_stream(spark, second, orders, escrows, out, ckpt, max_files_per_trigger=1)
    for name in files[2:]:
        os.link(os.path.join(first, name), os.path.join(second, name))
    # A redelivered file repeats events that were already applied.
    os.link(os.path.join(first, files[0]), os.path.join(second, "lifecycle_events-redelivered.parquet"))
    got = run_lifecycle_stream(spark, second, orders, escrows, out, ckpt, max_files_per_trigger=1)
    cols = ["event_id", "order_id", "action", "error"]
    assert got.count() == got.select("event_id").distinct().count()
    assert _rows(got, cols) == _rows(lifecycle_jobs.lifecycle_replay(spark, small_dir), cols)

    sales = live_product_sales(spark, out, read_table(spark, small_dir, "order_lines"),
                               os.path.join(scratch, "sales"), os.path.join(scratch, "sales-ckpt"))
    replay = lc.replay_lifecycle(read_table(spark, small_dir, "lifecycle_events").dropDuplicates(["event_id"]),
                                 orders, escrows)
    delivered = replay.times.where(F.col("t_deliver").isNotNull()).select(F.col("_key").alias("order_id"))
    want = (read_table(spark, small_dir, "order_lines").join(delivered, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    assert _rows(sales, ["product_id", "units"]) == _rows(want, ["product_id", "units"])


def test_orders_keep_their_state_in_a_bounded_number_of_groups(spark, tiny_dir, scratch, monkeypatch):
    monkeypatch.setattr(lifecycle_streams, "BUCKETS", 3)
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    _split(spark, tiny_dir, "lifecycle_events", "event_id", landing, 2)
    got = run_lifecycle_stream(spark, landing, read_table(spark, tiny_dir, "shop_orders"), read_table(spark, tiny_dir, "escrows"),
                               os.path.join(scratch, "out"), ckpt, max_files_per_trigger=1)
    cols = ["event_id", "order_id", "action", "error"]
    assert _rows(got, cols) == _rows(lifecycle_jobs.lifecycle_replay(spark, tiny_dir), cols)
    assert spark.read.format("statestore").load(ckpt).count() == 3


def test_live_sales_do_not_depend_on_the_groups_of_orders(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(lifecycle_streams, "BUCKETS", 3)
    delivered = lifecycle_jobs.delivery_lead_times(spark, tiny_dir).select("order_id")
    want = (read_table(spark, tiny_dir, "order_lines").join(delivered, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    assert _rows(stream_jobs.live_product_sales(spark, tiny_dir), ["product_id", "units"]) == _rows(want, ["product_id", "units"])
