"""Bookkeeping from a replay of the lifecycle calls: money movements, courier times, failed payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.checks import normalize_address
from marketlake.functions.ids import DEFAULT_BUCKET_WIDTH, running_total
from marketlake.operators.lifecycle import Replay


def held_before(escrows: DataFrame) -> Column:
    """The money that the stored escrows hold: what was paid in, less what was paid out on delivery."""
    paid_out = F.when(F.col("is_delivered"), F.col("store_amount") + F.col("courier_amount")).otherwise(F.lit(0))
    held = escrows.where(F.col("is_paid")).select(F.sum(F.col("order_amount") - paid_out))
    return F.coalesce(held.scalar(), F.lit(0)).cast("bigint")


def money_movements(replay: Replay) -> DataFrame:
    """(event_id, step, party, ts, order_id, from_address, to_address, amount) of every accepted pay and deliver.

    A pay moves the order's amount into escrow. A deliver moves the store's share to the owner (step 1)
    and then the courier's share to the courier (step 2).
    """
    contract, payer, owner, courier = (normalize_address(F.col(c)) for c in ("contract", "payer", "owner", "courier"))

    def movement(event: str, step: int, party: str, ts: str, source: Column, target: Column, amount: str) -> Column:
        return F.struct(F.col(event).alias("event_id"), F.lit(step).alias("step"), F.lit(party).alias("party"),
                        F.col(ts).alias("ts"), "order_id", source.alias("from_address"), target.alias("to_address"),
                        F.col(amount).alias("amount"))

    changed = replay.settled().where(F.col("t_pay").isNotNull() | F.col("t_deliver").isNotNull())
    return changed.select(F.inline(F.array(
        movement("t_pay", 0, "escrow", "paid_at", payer, contract, "order_amount"),
        movement("t_deliver", 1, "owner", "delivered_at", contract, owner, "store_amount"),
        movement("t_deliver", 2, "courier", "delivered_at", contract, courier, "courier_amount"),
    ))).where(F.col("event_id").isNotNull())


def settlement_ledger(replay: Replay, escrows: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every money movement with ``held``, the money in all escrows after it.

    Movements count in event_id order, the owner's before the courier's. ``escrows`` are the stored ones,
    with which the total opens.
    """
    change = F.when(F.col("step") == 0, F.col("amount")).otherwise(-F.col("amount"))
    ledger = running_total(money_movements(replay), ["event_id", "step"], change, held_before(escrows), "held",
                           bucket_width)
    return ledger.select("event_id", "party", "ts", "order_id", "from_address", "to_address", "amount", "held")


def courier_delivery_times(replay: Replay) -> DataFrame:
    """Per courier: the orders picked up and delivered in this log, and the seconds between the two calls.

    Times are those of the clients' clocks, so some may be negative.
    """
    micros = ((F.col("delivered_at") - F.col("picked_at")).cast("interval second").cast("decimal(20,6)")
              * F.lit(1_000_000)).cast("bigint")
    both = replay.times.where(F.col("t_pick").isNotNull() & F.col("t_deliver").isNotNull())
    per_courier = (both.select(normalize_address(F.col("pick_address")).alias("courier"), micros.alias("_t"))
                   .groupBy("courier").agg(F.count(F.lit(1)).alias("deliveries"), F.sum("_t").alias("_sum"),
                                           F.min("_t").alias("_min"), F.max("_t").alias("_max")))
    return per_courier.select("courier", "deliveries",
                              (F.col("_sum") / F.col("deliveries") / F.lit(1e6)).alias("avg_seconds"),
                              (F.col("_min") / F.lit(1e6)).alias("min_seconds"),
                              (F.col("_max") / F.lit(1e6)).alias("max_seconds"))


def payment_retry_patterns(replay: Replay) -> DataFrame:
    """Per order paid in this log and message: the pay calls that failed before the accepted one, and their wallets."""
    paid = replay.times.where(F.col("t_pay").isNotNull()).select(F.col("_key").alias("order_id"), "t_pay")
    failed = (replay.verdicts.where((F.col("action") == "pay") & F.col("error").isNotNull() & F.col("order").isNotNull())
              .select(F.col("order").alias("order_id"), "event_id", "error", normalize_address(F.col("address")).alias("wallet")))
    return (failed.join(paid, "order_id").where(F.col("event_id") < F.col("t_pay"))
            .groupBy("order_id", "error")
            .agg(F.count(F.lit(1)).alias("calls"), F.array_sort(F.collect_set("wallet")).alias("wallets")))
