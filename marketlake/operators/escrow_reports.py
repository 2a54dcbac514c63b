"""Reports over orders and their escrows: status checks, payouts, shares, backlogs, revenue.

Orders and escrows are joined on the contract address ignoring case. Both sides are keyed by
the lower-cased address so the join is a plain equi-join on one string column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.checks import normalize_address
from marketlake.functions.money import share
from marketlake.functions.times import seconds_between

STORE_PERCENT = 80
COURIER_PERCENT = 20


def contract_key(col: Column | str) -> Column:
    return F.lower(F.col(col) if isinstance(col, str) else col)


def orders_with_escrows(orders: DataFrame, escrows: DataFrame, how: str = "inner") -> DataFrame:
    """One row per order joined to the escrow of its contract (ignoring case)."""
    o = orders.select(F.col("id").alias("order_id"), "price", "status", "created_at", "email", "contract",
                      contract_key("contract").alias("_contract"))
    e = escrows.select(contract_key("contract").alias("_contract"), "customer", "courier", "owner",
                       "order_amount", "store_amount", "courier_amount", "is_paid", "is_picked",
                       "is_delivered")
    return o.join(e, "_contract", how).drop("_contract")


def shop_owner(escrows: DataFrame) -> Column:
    """The wallet that owns most of the stored escrows, which new ones get too; null if there are none."""
    return escrows.select(F.mode(normalize_address(F.col("owner")), deterministic=True)).scalar()


def escrow_status(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Each order with its escrow's buyer and flags."""
    return orders_with_escrows(orders, escrows).select(
        "order_id", "status", "customer", "courier", "is_paid", "is_picked", "is_delivered")


def revenue_split(escrows: DataFrame) -> DataFrame:
    """Store share, courier share and leftover unit of each escrow, from amount and paid flag."""
    paid = F.coalesce(F.col("is_paid"), F.lit(False))
    amount = F.col("order_amount")
    zero = F.lit(0).cast("bigint")
    store = F.when(paid, share(amount, STORE_PERCENT)).otherwise(zero)
    courier = F.when(paid, share(amount, COURIER_PERCENT)).otherwise(zero)
    residual = F.when(paid, amount - share(amount, STORE_PERCENT) - share(amount, COURIER_PERCENT)).otherwise(zero)
    return escrows.select("contract", "order_amount", store.alias("store_share"),
                          courier.alias("courier_share"), residual.alias("residual"))


def escrow_payouts(escrows: DataFrame, orders: DataFrame) -> DataFrame:
    """The two transfers of every delivered escrow: store share to owner, courier share to courier."""
    delivered = escrows.where(F.col("is_delivered"))
    keyed = orders.select(F.col("id").alias("order_id"), contract_key("contract").alias("_contract"))
    transfers = delivered.select(
        "contract",
        F.inline(F.array(
            F.struct(F.lit("owner").alias("party"), F.col("owner").alias("address"),
                     F.col("store_amount").alias("amount")),
            F.struct(F.lit("courier").alias("party"), F.col("courier").alias("address"),
                     F.col("courier_amount").alias("amount")))))
    return (transfers.withColumn("_contract", contract_key("contract"))
            .join(keyed, "_contract", "left")
            .select("contract", "order_id", "party", "address", "amount"))


def courier_earnings(escrows: DataFrame) -> DataFrame:
    """Deliveries and earnings per courier (addresses lower-cased)."""
    return (escrows.where(F.col("is_delivered") & F.col("courier").isNotNull())
            .groupBy(F.lower("courier").alias("courier"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum("courier_amount").cast("bigint").alias("earned")))


def courier_backlog(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders each courier has picked up (status PENDING) and not yet delivered."""
    pending = orders.where(F.col("status") == F.lit("PENDING"))
    return (orders_with_escrows(pending, escrows.where(F.col("courier").isNotNull()))
            .groupBy(F.lower("courier").alias("courier"))
            .agg(F.count(F.lit(1)).alias("open_orders"), F.min("created_at").alias("oldest")))


def funds_in_escrow(escrows: DataFrame) -> DataFrame:
    """Paid escrows awaiting delivery: how many, the amount held and how many are picked up."""
    held = escrows.where(F.col("is_paid") & ~F.col("is_delivered"))
    return held.agg(F.count(F.lit(1)).alias("escrows"),
                    F.coalesce(F.sum("order_amount"), F.lit(0)).cast("bigint").alias("held"),
                    F.count(F.when(F.col("is_picked"), 1)).alias("picked"))


def store_revenue_monthly(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Money released per month of order placement by delivered escrows."""
    delivered = orders_with_escrows(orders, escrows.where(F.col("is_delivered")))
    return (delivered.groupBy(F.trunc("created_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_amount").cast("bigint").alias("amount_total"),
                 F.sum("store_amount").cast("bigint").alias("store_total"),
                 F.sum("courier_amount").cast("bigint").alias("courier_total"))
            .withColumn("residual_total",
                        F.col("amount_total") - F.col("store_total") - F.col("courier_total")))


def status_escrow_mismatch(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders whose status disagrees with their escrow's flags."""
    j = orders_with_escrows(orders, escrows)
    paid, picked, delivered = (F.col("is_paid"), F.col("is_picked"), F.col("is_delivered"))
    status = F.col("status")
    consistent = (F.when(status == "CREATED", ~picked & ~delivered)
                  .when(status == "PENDING", paid & picked & ~delivered)
                  .when(status == "COMPLETE", paid & picked & delivered)
                  .otherwise(F.lit(True)))
    return (j.where(~F.coalesce(consistent, F.lit(False)))
            .select("order_id", "status", "is_paid", "is_picked", "is_delivered"))


def stale_unpaid_orders(orders: DataFrame, escrows: DataFrame, days: int = 14,
                        as_of: Column | None = None) -> DataFrame:
    """CREATED, unpaid orders placed more than ``days`` days before ``as_of``.

    ``as_of`` defaults to the latest placement time, computed as a scalar subquery.
    """
    if as_of is None:
        as_of = orders.select(F.max("created_at")).scalar()
    j = orders_with_escrows(orders.where(F.col("status") == "CREATED"),
                            escrows.where(~F.col("is_paid")))
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    age = F.floor(seconds_between(F.col("created_at"), as_of) / F.lit(86_400))
    return (j.where(F.col("created_at") < cutoff)
            .select("order_id", "email", "created_at", age.cast("bigint").alias("age_days")))


# Reference SQL for the reports above, over the stored tables as views under their own names.

ESCROW_STATUS_SQL = """
SELECT o.id AS order_id, o.status, e.customer, e.courier, e.is_paid, e.is_picked, e.is_delivered
FROM shop_orders o JOIN escrows e ON lower(o.contract) = lower(e.contract)
"""

REVENUE_SPLIT_SQL = """
SELECT contract, order_amount,
       CAST(CASE WHEN is_paid THEN (order_amount * 80) // 100 ELSE 0 END AS BIGINT) AS store_share,
       CAST(CASE WHEN is_paid THEN (order_amount * 20) // 100 ELSE 0 END AS BIGINT) AS courier_share,
       CAST(CASE WHEN is_paid THEN order_amount - (order_amount * 80) // 100 - (order_amount * 20) // 100
                 ELSE 0 END AS BIGINT) AS residual
FROM escrows
"""

ESCROW_PAYOUTS_SQL = """
WITH delivered AS (SELECT * FROM escrows WHERE is_delivered),
transfers AS (
  SELECT contract, 'owner' AS party, owner AS address, store_amount AS amount FROM delivered
  UNION ALL
  SELECT contract, 'courier' AS party, courier AS address, courier_amount AS amount FROM delivered)
SELECT t.contract, o.id AS order_id, t.party, t.address, t.amount
FROM transfers t LEFT JOIN shop_orders o ON lower(o.contract) = lower(t.contract)
"""

COURIER_EARNINGS_SQL = """
SELECT lower(courier) AS courier, COUNT(*) AS deliveries, CAST(SUM(courier_amount) AS BIGINT) AS earned
FROM escrows WHERE is_delivered AND courier IS NOT NULL GROUP BY lower(courier)
"""

COURIER_BACKLOG_SQL = """
SELECT lower(e.courier) AS courier, COUNT(*) AS open_orders, MIN(o.created_at) AS oldest
FROM shop_orders o JOIN escrows e ON lower(o.contract) = lower(e.contract)
WHERE o.status = 'PENDING' AND e.courier IS NOT NULL GROUP BY lower(e.courier)
"""

FUNDS_IN_ESCROW_SQL = """
SELECT COUNT(*) AS escrows, CAST(COALESCE(SUM(order_amount), 0) AS BIGINT) AS held,
       COUNT(*) FILTER (WHERE is_picked) AS picked
FROM escrows WHERE is_paid AND NOT is_delivered
"""

STORE_REVENUE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, COUNT(*) AS orders,
       CAST(SUM(e.order_amount) AS BIGINT) AS amount_total, CAST(SUM(e.store_amount) AS BIGINT) AS store_total,
       CAST(SUM(e.courier_amount) AS BIGINT) AS courier_total,
       CAST(SUM(e.order_amount) - SUM(e.store_amount) - SUM(e.courier_amount) AS BIGINT) AS residual_total
FROM shop_orders o JOIN escrows e ON lower(o.contract) = lower(e.contract)
WHERE e.is_delivered GROUP BY 1
"""

STATUS_ESCROW_MISMATCH_SQL = """
SELECT o.id AS order_id, o.status, e.is_paid, e.is_picked, e.is_delivered
FROM shop_orders o JOIN escrows e ON lower(o.contract) = lower(e.contract)
WHERE NOT COALESCE(CASE o.status
  WHEN 'CREATED' THEN NOT e.is_picked AND NOT e.is_delivered
  WHEN 'PENDING' THEN e.is_paid AND e.is_picked AND NOT e.is_delivered
  WHEN 'COMPLETE' THEN e.is_paid AND e.is_picked AND e.is_delivered
  ELSE TRUE END, FALSE)
"""

STALE_UNPAID_ORDERS_SQL = """
WITH as_of AS (SELECT MAX(created_at) AS t FROM shop_orders)
SELECT o.id AS order_id, o.email, o.created_at,
       CAST(floor(date_diff('second', o.created_at, a.t) / 86400) AS BIGINT) AS age_days
FROM shop_orders o JOIN escrows e ON lower(o.contract) = lower(e.contract), as_of a
WHERE o.status = 'CREATED' AND NOT e.is_paid AND o.created_at < a.t - INTERVAL 14 DAY
"""
