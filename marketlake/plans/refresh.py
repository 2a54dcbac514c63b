"""The shop's refresh over the stored tables and logs in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.refresh import TABLES, order_overview, refresh_shop
from marketlake.session import scratch_path
from marketlake.sources.tables import read_log, read_table
from marketlake.sources.versions import Change, read_version


def refresh_into(spark: SparkSession, root: str, shop: str) -> DataFrame:
    """Apply the logs under ``root`` to the newest tables of the versioned ``shop`` folder.

    Tables that the shop has no version of yet come from ``root``. Returns all orders after the refresh.
    """
    before = {name: read_table(spark, root, name) for name in TABLES} | read_version(spark, shop)
    after = refresh_shop(before, *(read_log(spark, root, name) for name in ("catalog_lines", "order_requests", "lifecycle_events")),
                         Change(spark, shop))
    return order_overview(before["shop_orders"], after)


def shop_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All orders after one refresh, which is written to a new folder under the shared one."""
    return refresh_into(spark, root, scratch_path(spark, "shop"))
