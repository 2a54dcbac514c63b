"""Jobs that write their results back as new table snapshots under a target folder.

Each job reads the stored tables from ``root``, computes the change, and writes every table it
changes as ``<target>/<table>.parquet`` — a complete new snapshot next to, never over, the
input. Tables a job does not change are not written.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ids import consecutive_ids
from marketlake.operators import account_history as ah
from marketlake.operators import accounts as ac
from marketlake.operators import catalog as ca
from marketlake.operators import documents as do
from marketlake.operators import escrow_reports as er
from marketlake.operators import integrity
from marketlake.operators import intake as it
from marketlake.operators import lifecycle as lc
from marketlake.operators import statistics as st
from marketlake.sources import sinks
from marketlake.sources.tables import read_log, read_table, table_path


def commit_catalog_upload(spark: SparkSession, root: str, target: str) -> None:
    products, categories, links = (read_table(spark, root, n) for n in
                                   ("products", "categories", "product_categories"))
    upload = ca.upload_catalog(read_table(spark, root, "catalog_lines"), products, categories)
    sinks.write_snapshot(sinks.append_rows(products, upload.product_rows()), table_path(target, "products"))
    sinks.write_snapshot(sinks.append_rows(categories, upload.category_rows()), table_path(target, "categories"))
    sinks.write_snapshot(sinks.append_rows(links, upload.link_rows(links)),
                         table_path(target, "product_categories"))


def commit_order_intake(spark: SparkSession, root: str, target: str) -> None:
    orders, lines, escrows = (read_table(spark, root, n) for n in ("shop_orders", "order_lines", "escrows"))
    intake = it.intake_orders(read_log(spark, root, "order_requests"), read_table(spark, root, "products"),
                              orders, owner=er.shop_owner(escrows))
    next_line = F.coalesce(lines.select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)
    new_lines = consecutive_ids(intake.lines, ["order_id", "line_no"], next_line, "id")
    sinks.write_snapshot(sinks.append_rows(orders, intake.order_rows()), table_path(target, "shop_orders"))
    sinks.write_snapshot(sinks.append_rows(lines, new_lines), table_path(target, "order_lines"))
    sinks.write_snapshot(sinks.append_rows(escrows, intake.escrows), table_path(target, "escrows"))


def commit_lifecycle(spark: SparkSession, root: str, target: str) -> None:
    orders, escrows = read_table(spark, root, "shop_orders"), read_table(spark, root, "escrows")
    replay = lc.replay_lifecycle(read_log(spark, root, "lifecycle_events"), orders, escrows)
    new_orders, new_escrows = lc.merge_state(orders, escrows, replay.final_state())
    sinks.write_snapshot(new_orders, table_path(target, "shop_orders"))
    sinks.write_snapshot(new_escrows, table_path(target, "escrows"))


def commit_account_registration(spark: SparkSession, root: str, target: str) -> None:
    accounts = read_table(spark, root, "accounts")
    reg = ac.register_accounts(read_table(spark, root, "account_requests"), accounts)
    sinks.write_snapshot(sinks.append_rows(accounts, reg.new_accounts), table_path(target, "accounts"))


def commit_account_deletion(spark: SparkSession, root: str, target: str) -> None:
    deletion = ac.delete_accounts(read_table(spark, root, "account_requests"), read_table(spark, root, "accounts"))
    sinks.write_snapshot(deletion.remaining, table_path(target, "accounts"))


def commit_account_requests(spark: SparkSession, root: str, target: str) -> None:
    """The accounts after registrations and deletions that each see the earlier ones."""
    history = ah.replay_accounts(read_table(spark, root, "account_requests"), read_table(spark, root, "accounts"))
    sinks.write_snapshot(history.accounts, table_path(target, "accounts"))


def write_integrity_quarantine(spark: SparkSession, root: str, target: str) -> None:
    violations = integrity.shop_integrity_check(*[read_table(spark, root, n) for n in (
        "products", "categories", "product_categories", "shop_orders", "order_lines", "escrows")])
    sinks.write_snapshot(violations, table_path(target, "quarantine"))


def write_statistics_reports(spark: SparkSession, root: str, target: str) -> None:
    orders, lines = read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines")
    products = st.product_statistics(read_table(spark, root, "products"), orders, lines)
    categories = st.category_statistics(read_table(spark, root, "categories"),
                                        read_table(spark, root, "product_categories"), orders, lines)
    sinks.write_report(sinks.product_statistics_report(products), f"{target}/product_statistics")
    sinks.write_report(sinks.category_statistics_report(categories), f"{target}/category_statistics")


def write_search_document(spark: SparkSession, root: str, target: str, name_term: str = "", category_term: str = "") -> None:
    found = do.search_document(*[read_table(spark, root, n) for n in ("products", "categories", "product_categories")],
                               name_term=name_term, category_term=category_term)
    do.write_document(found, do.SEARCH_SECTIONS, target)
