"""Bring a shop up to date from its raw logs: catalog uploads, then order requests, then order calls.

Each stage works on the tables that the one before left, so requests may order products that were
just uploaded, and calls may pay for orders that were just created. All snapshots are published
together at the end. A run that stops before that changes nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ids import consecutive_ids
from marketlake.operators.catalog import upload_catalog
from marketlake.operators.escrow_reports import orders_with_escrows, shop_owner
from marketlake.operators.intake import intake_orders
from marketlake.operators.lifecycle import judge_events, merge_calls, replay_lifecycle
from marketlake.session import saved
from marketlake.sources.sinks import append_rows
from marketlake.sources.versions import Change

TABLES = "products", "categories", "product_categories", "shop_orders", "order_lines", "escrows"


def refresh_shop(shop: dict[str, DataFrame], lines: DataFrame, requests: DataFrame, calls: DataFrame,
                 change: Change) -> dict[str, DataFrame]:
    """Apply the three logs to the tables of ``shop`` and publish the result as one change.

    ``requests`` and ``calls`` hold one row per id. Returns the new tables, with ``rejected_files``,
    ``rejected_requests`` and ``rejected_calls`` beside the six in ``TABLES``.
    """
    new = {}
    upload = upload_catalog(lines, shop["products"], shop["categories"])
    for name, rows in (("products", upload.product_rows()), ("categories", upload.category_rows()),
                       ("product_categories", upload.link_rows(shop["product_categories"]))):
        new[name] = change.write(name, append_rows(shop[name], rows))
    new["rejected_files"] = change.write("rejected_files", upload.files.where(~F.col("accepted")).select("file", "lines", "error"))

    intake = intake_orders(requests, new["products"], shop["shop_orders"], owner=shop_owner(shop["escrows"]))
    next_line = F.coalesce(shop["order_lines"].select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)
    order_lines = consecutive_ids(intake.lines, ["order_id", "line_no"], next_line, "id")
    new["order_lines"] = change.write("order_lines", append_rows(shop["order_lines"], order_lines))
    new["rejected_requests"] = change.write(
        "rejected_requests", intake.verdicts.where(F.col("error").isNotNull()).select("request_id", "ts", "email", "error"))
    orders = append_rows(shop["shop_orders"], saved(intake.order_rows(), "created-orders"))
    escrows = append_rows(shop["escrows"], saved(intake.escrows, "created-escrows"))

    replay = replay_lifecycle(calls, orders, escrows)
    times = saved(replay.times, "accepted-calls")
    orders, escrows = merge_calls(orders, escrows, times)
    new["shop_orders"], new["escrows"] = change.write("shop_orders", orders), change.write("escrows", escrows)
    verdicts = judge_events(replay.calls, times)
    new["rejected_calls"] = change.write(
        "rejected_calls", verdicts.where(F.col("error").isNotNull()).select("event_id", "ts", "order_id", "action", "error"))
    change.publish()
    return new


def order_overview(before: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """Every order of the refreshed tables, whether it is new, its number of lines, and its state.

    ``before`` are the orders as they were; new ones have larger ids.
    """
    known = F.coalesce(before.select(F.max("id")).scalar(), F.lit(0))
    lines = after["order_lines"].groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = orders_with_escrows(after["shop_orders"], after["escrows"], "left").join(lines, "order_id", "left")
    return orders.select("order_id", (F.col("order_id") > known).alias("created"), "email", "price",
                         F.coalesce("lines", F.lit(0)).alias("lines"), "status", "is_paid", "is_picked", "is_delivered")
