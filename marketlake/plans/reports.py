"""Order, escrow, buyer and search reports over the stored tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import customers as cu
from marketlake.operators import documents as do
from marketlake.operators import escrow_reports as er
from marketlake.operators import history as hi
from marketlake.operators import search as se
from marketlake.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def escrow_status(spark: SparkSession, root: str) -> DataFrame:
    return er.escrow_status(*_t(spark, root, "shop_orders", "escrows"))


def revenue_split(spark: SparkSession, root: str) -> DataFrame:
    return er.revenue_split(*_t(spark, root, "escrows"))


def escrow_payouts(spark: SparkSession, root: str) -> DataFrame:
    return er.escrow_payouts(*_t(spark, root, "escrows", "shop_orders"))


def courier_earnings(spark: SparkSession, root: str) -> DataFrame:
    return er.courier_earnings(*_t(spark, root, "escrows"))


def courier_backlog(spark: SparkSession, root: str) -> DataFrame:
    return er.courier_backlog(*_t(spark, root, "shop_orders", "escrows"))


def funds_in_escrow(spark: SparkSession, root: str) -> DataFrame:
    return er.funds_in_escrow(*_t(spark, root, "escrows"))


def store_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return er.store_revenue_monthly(*_t(spark, root, "shop_orders", "escrows"))


def status_escrow_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return er.status_escrow_mismatch(*_t(spark, root, "shop_orders", "escrows"))


def stale_unpaid_orders(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    return er.stale_unpaid_orders(*_t(spark, root, "shop_orders", "escrows"), days=days)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_order_summary(*_t(spark, root, "shop_orders"))


def orphan_order_emails(spark: SparkSession, root: str) -> DataFrame:
    return cu.orphan_order_emails(*_t(spark, root, "shop_orders", "accounts"))


def daily_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return cu.daily_order_totals(*_t(spark, root, "shop_orders"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_retention_cohorts(*_t(spark, root, "shop_orders"))


def top_customers_by_spend(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return cu.top_customers_by_spend(*_t(spark, root, "shop_orders"), k=k)


def order_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return cu.order_price_mismatch(*_t(spark, root, "shop_orders", "order_lines", "products"))


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return cu.approx_distinct_buyers_per_product(*_t(spark, root, "order_lines", "shop_orders"))


def order_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cu.order_price_quantiles(*_t(spark, root, "shop_orders"))


def product_search(spark: SparkSession, root: str, name_term: str = "",
                   category_term: str = "") -> DataFrame:
    return se.product_search(*_t(spark, root, "products", "categories", "product_categories"),
                             name_term=name_term, category_term=category_term)


def category_search(spark: SparkSession, root: str, name_term: str = "",
                    category_term: str = "") -> DataFrame:
    return se.category_search(*_t(spark, root, "products", "categories", "product_categories"),
                              name_term=name_term, category_term=category_term)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return hi.order_history(*_t(spark, root, "products", "categories", "product_categories",
                                "shop_orders", "order_lines"))


def orders_to_deliver(spark: SparkSession, root: str) -> DataFrame:
    return hi.orders_to_deliver(*_t(spark, root, "shop_orders"))


def deliver_queue_json(spark: SparkSession, root: str) -> DataFrame:
    return hi.deliver_queue_json(*_t(spark, root, "shop_orders"))


def search_document(spark: SparkSession, root: str, name_term: str = "", category_term: str = "") -> DataFrame:
    return do.search_document(*_t(spark, root, "products", "categories", "product_categories"),
                              name_term=name_term, category_term=category_term)


def order_status_documents(spark: SparkSession, root: str) -> DataFrame:
    return do.order_status_documents(*_t(spark, root, "products", "categories", "product_categories",
                                         "shop_orders", "order_lines"))
