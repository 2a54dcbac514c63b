"""Buyer and order reports: summaries, cohorts, daily series, rankings, price checks.

A buyer is the lower-cased order email. Buyers are skewed (one may place a large share of all
orders), so every per-buyer figure is an algebraic aggregate that Spark combines map-side, and
per-buyer windows only ever run over already-aggregated rows (one per buyer and month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.money import money, sum_money


def _buyer() -> F.Column:
    return F.lower("email")


def customer_order_summary(orders: DataFrame) -> DataFrame:
    done = F.col("status") == F.lit("COMPLETE")
    return orders.groupBy(_buyer().alias("email")).agg(
        F.count(F.lit(1)).alias("orders"),
        sum_money(money("price")).alias("total"),
        F.coalesce(sum_money(F.when(done, money("price"))), F.lit(0.0)).alias("completed_total"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"))


def orphan_order_emails(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Order emails (lower-cased) with no account of the same email ignoring case."""
    known = accounts.select(F.lower("email").alias("email"))
    per_email = orders.groupBy(_buyer().alias("email")).agg(
        F.count(F.lit(1)).alias("orders"), sum_money(money("price")).alias("total"),
        F.max("created_at").alias("last_order"))
    return per_email.join(known, "email", "left_anti")


def daily_order_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("created_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("orders"), sum_money(money("price")).alias("value"))


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Distinct buyers per first-order month and months since it."""
    active = (orders.select(_buyer().alias("buyer"), F.trunc("created_at", "month").alias("month"))
              .distinct())
    first = Window.partitionBy("buyer")
    with_cohort = active.withColumn("cohort", F.min("month").over(first))
    months_after = (F.year("month") * 12 + F.month("month")) - (F.year("cohort") * 12 + F.month("cohort"))
    return (with_cohort.groupBy("cohort", months_after.cast("int").alias("months_after"))
            .agg(F.count(F.lit(1)).alias("buyers")))


def top_customers_by_spend(orders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with most spent in completed orders; ties by email in code point order."""
    spent = (orders.where(F.col("status") == F.lit("COMPLETE"))
             .groupBy(_buyer().alias("email")).agg(sum_money(money("price")).alias("spent")))
    top = spent.orderBy(F.col("spent").desc(), F.col("email").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("spent").desc(), F.col("email").asc()))
        .cast("int").alias("rank"), "email", "spent")


def order_price_mismatch(orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                         tolerance: float = 0.005) -> DataFrame:
    """Orders whose stored total differs from their lines priced at current product prices."""
    priced = (order_lines.select("order_id", "product_id", "quantity")
              .join(products.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
              .groupBy("order_id")
              .agg(F.sum(F.col("quantity").cast("decimal(20,0)") * money("price")).alias("line_total"),
                   F.count(F.lit(1)).alias("lines")))
    j = (orders.select(F.col("id").alias("order_id"), "price")
         .join(priced, "order_id", "left")
         .select("order_id", "price",
                 F.coalesce(F.col("line_total"), F.lit(0).cast("decimal(38,4)")).alias("line_total"),
                 F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
    return (j.where(F.abs(money("price") - F.col("line_total")) > F.lit(tolerance))
            .select("order_id", "price", F.col("line_total").cast("double").alias("line_total"), "lines"))


def approx_distinct_buyers_per_product(order_lines: DataFrame, orders: DataFrame,
                                       lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct buyers per product with mergeable HyperLogLog sketches.

    Sketches are built map-side and merged, so a product on a large share of lines costs no more
    than any other. The sketch stores exact hash coupons while a product has few buyers, which
    keeps small counts exact; rounding the estimate there removes interpolation noise.
    """
    buyers = (order_lines.select("order_id", "product_id")
              .join(orders.select(F.col("id").alias("order_id"), _buyer().alias("buyer")), "order_id"))
    est = (buyers.groupBy("product_id")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyer", lg_config_k)).alias("_est")))
    return est.select("product_id", F.col("_est").cast("double").alias("buyers"))


def order_price_quantiles(orders: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order value per month."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy(F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Reference SQL for the reports above, over the stored tables as views under their own names.

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT lower(email) AS email, COUNT(*) AS orders,
       CAST(SUM(CAST(price AS DECIMAL(20,4))) AS DOUBLE) AS total,
       COALESCE(CAST(SUM(CAST(price AS DECIMAL(20,4))) FILTER (WHERE status = 'COMPLETE') AS DOUBLE), 0.0)
         AS completed_total,
       MIN(created_at) AS first_order, MAX(created_at) AS last_order
FROM shop_orders GROUP BY lower(email)
"""

ORPHAN_ORDER_EMAILS_SQL = """
SELECT lower(email) AS email, COUNT(*) AS orders, CAST(SUM(CAST(price AS DECIMAL(20,4))) AS DOUBLE) AS total,
       MAX(created_at) AS last_order
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = lower(o.email))
GROUP BY lower(email)
"""

DAILY_ORDER_TOTALS_SQL = """
SELECT CAST(created_at AS DATE) AS day, status, COUNT(*) AS orders,
       CAST(SUM(CAST(price AS DECIMAL(20,4))) AS DOUBLE) AS value
FROM shop_orders GROUP BY 1, 2
"""

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT lower(email) AS buyer, CAST(date_trunc('month', created_at) AS DATE) AS month
                FROM shop_orders),
cohorts AS (SELECT buyer, month, MIN(month) OVER (PARTITION BY buyer) AS cohort FROM active)
SELECT cohort, CAST((year(month) * 12 + month(month)) - (year(cohort) * 12 + month(cohort)) AS INTEGER)
         AS months_after,
       COUNT(*) AS buyers
FROM cohorts GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH spent AS (SELECT lower(email) AS email, CAST(SUM(CAST(price AS DECIMAL(20,4))) AS DOUBLE) AS spent
               FROM shop_orders WHERE status = 'COMPLETE' GROUP BY 1),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY spent DESC, email) AS INTEGER) AS rank,
                  email, spent FROM spent)
SELECT rank, email, spent FROM ranked WHERE rank <= 100
"""

ORDER_PRICE_MISMATCH_SQL = """
WITH priced AS (
  SELECT l.order_id, SUM(l.quantity * CAST(p.price AS DECIMAL(20,4))) AS line_total, COUNT(*) AS lines
  FROM order_lines l LEFT JOIN products p ON p.id = l.product_id GROUP BY l.order_id)
SELECT o.id AS order_id, o.price, CAST(COALESCE(q.line_total, 0) AS DOUBLE) AS line_total,
       COALESCE(q.lines, 0) AS lines
FROM shop_orders o LEFT JOIN priced q ON q.order_id = o.id
WHERE abs(CAST(o.price AS DECIMAL(20,4)) - COALESCE(q.line_total, 0)) > 0.005
"""
