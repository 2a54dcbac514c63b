"""Streaming jobs run to completion over the logs in one folder.

Each call starts a fresh run: its checkpoint and output folders are new paths under the shared
checkpoint folder (``spark.checkpoint.dir``). Calling the functions in
:mod:`marketlake.streaming` with a fixed checkpoint path instead resumes a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.escrow_reports import shop_owner
from marketlake.session import scratch_path
from marketlake.sources.tables import read_table
from marketlake.streaming import accounts as acs
from marketlake.streaming import catalog as cas
from marketlake.streaming import intake as ins
from marketlake.streaming import lifecycle as lcs


def _run_lifecycle(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    base = scratch_path(spark, "lifecycle-stream")
    verdicts = lcs.run_lifecycle_stream(spark, root, read_table(spark, root, "shop_orders"),
                                        read_table(spark, root, "escrows"), f"{base}/verdicts",
                                        f"{base}/checkpoint")
    return verdicts, base


def lifecycle_stream(spark: SparkSession, root: str) -> DataFrame:
    verdicts, _ = _run_lifecycle(spark, root)
    return verdicts.select("event_id", "order_id", "action", "error")


def live_product_sales(spark: SparkSession, root: str) -> DataFrame:
    _, base = _run_lifecycle(spark, root)
    return lcs.live_product_sales(spark, f"{base}/verdicts", read_table(spark, root, "order_lines"),
                                  f"{base}/sales", f"{base}/sales-checkpoint").select("product_id", "units")


def order_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "intake-stream")
    verdicts = ins.run_intake_stream(spark, root, read_table(spark, root, "products"),
                                     read_table(spark, root, "shop_orders"), f"{base}/out", f"{base}/checkpoint",
                                     owner=shop_owner(read_table(spark, root, "escrows")))
    return verdicts.select("request_id", "error", "price", "order_amount", "order_id")


def account_request_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "account-stream")
    verdicts = acs.run_account_stream(spark, root, read_table(spark, root, "accounts"), f"{base}/out",
                                      f"{base}/checkpoint")
    return verdicts.select("request_id", "action", "error")


def catalog_folder_watch(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The verdicts of the catalog files in the upload ``folder``, against the shop under ``root``."""
    base = scratch_path(spark, "catalog-watch")
    files = cas.run_catalog_watch(spark, folder, read_table(spark, root, "products"), read_table(spark, root, "categories"),
                                  read_table(spark, root, "product_categories"), f"{base}/out", f"{base}/checkpoint")
    return files.select("file", "lines", "accepted", "error", "new_products")
