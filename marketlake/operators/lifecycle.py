"""The order lifecycle: pay, pickup and deliver calls replayed against orders and escrows.

``CREATED, unpaid --pay--> CREATED, paid --pickup--> PENDING --deliver--> COMPLETE``

Each call is judged on the state its order is in when the call arrives (event_id order), and the
first failing check gives its message. Because every transition can happen at most once per
order and state only moves forward, an order's whole history is fixed by three event ids: the
accepted pay, pickup and deliver. Each is the *smallest* event id that passes its checks given
the earlier transitions:

* pay: the first pay with good keys and enough balance, unless the order is already paid;
* pickup: the first pickup of a CREATED order with a valid address, arriving after it is paid;
* deliver: the first deliver by the buyer with good keys, arriving once the order is PENDING,
  paid and picked up.

So the replay is three grouped ``min`` aggregations, each joined to the candidates of the next,
followed by one per-event verdict expression. ``min`` combines map-side, so an order that draws
a large share of all events is never gathered into one task, and no per-order event list is
ever built. Calls with a missing or unknown order id are judged without any grouping. All four
steps read the calls with their order's state, which are joined and written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.joins import left_join_nonnull
from marketlake.functions.checks import first_failure, is_blank, is_valid_address, normalize_address, trimmed
from marketlake.functions.money import share
from marketlake.functions.times import seconds_between
from marketlake.operators.escrow_reports import COURIER_PERCENT, STORE_PERCENT, orders_with_escrows
from marketlake.session import saved

ORDER_ID_PATTERN = r"\A\+?[0-9]+\z"
ACTIONS = ("pay", "pickup", "deliver")

STATE_COLUMNS = ["order_id", "price", "status", "created_at", "contract", "owner", "customer", "courier",
                 "order_amount", "store_amount", "courier_amount", "is_paid", "is_picked", "is_delivered"]
# What the checks of a call look at.
JUDGED_COLUMNS = ["order_id", "price", "status", "customer", "is_paid", "is_picked"]


def order_state(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """One row per order that has an escrow: the order's status and price with the escrow."""
    return orders_with_escrows(orders, escrows).select(*STATE_COLUMNS)


def parse_order_key(order_id: Column) -> Column:
    """The order id sent as text, trimmed, as a positive integer; null when it is not one."""
    text = trimmed(order_id)
    value = text.try_cast("bigint")
    return F.when(text.rlike(ORDER_ID_PATTERN) & (value > 0), value)


def keys_error(credential_status: Column) -> Column:
    return first_failure([
        (credential_status.isNull() | (credential_status == "missing_keys"), "Missing keys."),
        (credential_status == "missing_passphrase", "Missing passphrase."),
        (credential_status != "ok", "Invalid credentials."),
    ])


def _with_state(events: DataFrame, state: DataFrame) -> DataFrame:
    keyed = events.withColumn("_key", parse_order_key(F.col("order_id")))
    s = state.select([F.col(c).alias("s_" + c) for c in JUDGED_COLUMNS])
    return left_join_nonnull(keyed, s, "_key", "s_order_id")


def _has_funds(balance: Column, price: Column) -> Column:
    return balance.isNotNull() & (balance.cast("double") >= price)


def transition_times(joined: DataFrame) -> DataFrame:
    """Per order with events: event id, ts and address of its accepted pay and pickup, id and ts of its deliver."""
    e = F.col("event_id")
    known = joined.where(F.col("s_order_id").isNotNull())
    pays = (known.where((F.col("action") == "pay") & ~F.col("s_is_paid")
                        & (F.col("credential_status") == "ok")
                        & _has_funds(F.col("balance"), F.col("s_price")))
            .groupBy("_key").agg(F.min(F.struct(e.alias("id"), "ts", "address")).alias("_pay")))
    pays = pays.select("_key", F.col("_pay.id").alias("t_pay"), F.col("_pay.ts").alias("paid_at"),
                       F.col("_pay.address").alias("payer"))
    pickups = (known.where((F.col("action") == "pickup") & (F.col("s_status") == "CREATED")
                           & is_valid_address(F.col("address")))
               .join(pays.select("_key", "t_pay"), "_key", "left")
               .where(F.col("s_is_paid") | (F.col("t_pay") < e))
               .groupBy("_key").agg(F.min(F.struct(e.alias("id"), "ts", "address")).alias("_pick")))
    pickups = pickups.select("_key", F.col("_pick.id").alias("t_pick"), F.col("_pick.ts").alias("picked_at"),
                             F.col("_pick.address").alias("pick_address"))
    delivers = (known.where((F.col("action") == "deliver") & (F.col("credential_status") == "ok")
                            & (F.lower("address") == F.lower("s_customer")))
                .join(pays.select("_key", "t_pay"), "_key", "left")
                .join(pickups.select("_key", "t_pick"), "_key", "left")
                .where(((F.col("s_status") == "PENDING")
                        | ((F.col("s_status") == "CREATED") & (F.col("t_pick") < e)))
                       & (F.col("s_is_paid") | (F.col("t_pay") < e))
                       & (F.col("s_is_picked") | (F.col("t_pick") < e)))
                .groupBy("_key").agg(F.min(F.struct(e.alias("id"), F.col("ts"))).alias("_del")))
    delivers = delivers.select("_key", F.col("_del.id").alias("t_deliver"),
                               F.col("_del.ts").alias("delivered_at"))
    return pays.join(pickups, "_key", "full").join(delivers, "_key", "full")


def _before(t: Column, e: Column) -> Column:
    """Whether transition ``t`` (null: never) happened before event ``e``."""
    return F.coalesce(t < e, F.lit(False))


def judge_events(joined: DataFrame, times: DataFrame) -> DataFrame:
    """The verdict of every event given its order's transition times."""
    j = left_join_nonnull(joined, times.select("_key", "t_pay", "t_pick", "t_deliver"), "_key")
    e = F.col("event_id")
    init = F.col("s_status")
    status = (F.when(_before(F.col("t_deliver"), e), F.lit("COMPLETE"))
              .when(_before(F.col("t_pick"), e), F.lit("PENDING"))
              .otherwise(init))
    paid = F.col("s_is_paid") | _before(F.col("t_pay"), e)
    picked = F.col("s_is_picked") | _before(F.col("t_pick"), e)
    action, address = F.col("action"), F.col("address")
    keys = keys_error(F.col("credential_status"))
    pay = first_failure([
        (keys.isNotNull(), keys),
        (~_has_funds(F.col("balance"), F.col("s_price")), "Insufficient funds."),
        (paid, "Transfer already complete."),
    ])
    pickup = first_failure([
        (status != "CREATED", "Invalid order id."),
        (is_blank(address), "Missing address."),
        (~is_valid_address(address), "Invalid address."),
        (~paid, "Transfer not complete."),
    ])
    deliver = first_failure([
        (status != "PENDING", "Invalid order id."),
        (keys.isNotNull(), keys),
        (~F.coalesce(F.lower(address) == F.lower(F.col("s_customer")), F.lit(False)),
         "Invalid customer account."),
        (~paid, "Transfer not complete."),
        (~picked, "Delivery not complete."),
    ])
    error = (F.when(F.col("order_id").isNull(), F.lit("Missing order id."))
             .when(F.col("s_order_id").isNull(), F.lit("Invalid order id."))
             .when(action == "pay", pay)
             .when(action == "pickup", pickup)
             .when(action == "deliver", deliver)
             .otherwise(F.lit("Invalid order id.")))
    return j.select("event_id", "ts", "order_id", "action", error.alias("error"), "address",
                    F.col("s_order_id").alias("order"))


def state_after_calls() -> dict[str, Column]:
    """An order's and escrow's columns after the accepted calls, from those before and the transition times."""
    paid_now = F.col("t_pay").isNotNull()
    picked_now = F.col("t_pick").isNotNull()
    delivered_now = F.col("t_deliver").isNotNull()
    return {
        "status": (F.when(delivered_now, F.lit("COMPLETE")).when(picked_now, F.lit("PENDING"))
                   .otherwise(F.col("status"))),
        "is_paid": F.col("is_paid") | paid_now,
        "is_picked": F.col("is_picked") | picked_now,
        "is_delivered": F.col("is_delivered") | delivered_now,
        "courier": F.when(picked_now, normalize_address(F.col("pick_address"))).otherwise(F.col("courier")),
        "store_amount": F.when(paid_now, share(F.col("order_amount"), STORE_PERCENT)).otherwise(F.col("store_amount")),
        "courier_amount": (F.when(paid_now, share(F.col("order_amount"), COURIER_PERCENT))
                           .otherwise(F.col("courier_amount"))),
    }


@dataclass(frozen=True)
class Replay:
    """Verdicts of a replay, the transition times per order, the state they start from and the calls with it.

    ``verdicts`` names each call's order as a number too (``order``), null where no order with an
    escrow is meant.
    """

    verdicts: DataFrame
    times: DataFrame
    state: DataFrame
    calls: DataFrame

    def settled(self) -> DataFrame:
        """Every order with an escrow, its contract and owner, when it was paid, picked up and
        delivered in this log, and its state after that."""
        t = self.times.withColumnRenamed("_key", "order_id")
        s = self.state.join(t, "order_id", "left")
        after = state_after_calls()
        return s.select(
            "order_id", "contract", "owner", "order_amount", "t_pay", "paid_at", "payer", "t_pick", "picked_at",
            "t_deliver", "delivered_at", *[value.alias(name) for name, value in after.items()])

    def final_state(self) -> DataFrame:
        """Every order with an escrow after all accepted events, as merged into the tables."""
        return self.settled().select("order_id", "status", "is_paid", "is_picked", "is_delivered", "courier",
                                     "store_amount", "courier_amount")

    def deliveries(self) -> DataFrame:
        """Orders whose deliver call was accepted, with placement and confirmation times."""
        t = self.times.where(F.col("t_deliver").isNotNull()).withColumnRenamed("_key", "order_id")
        return (t.join(self.state.select("order_id", "created_at"), "order_id")
                .select("order_id", "created_at", "delivered_at",
                        seconds_between(F.col("created_at"), F.col("delivered_at")).alias("lead_seconds")))


def replay_lifecycle(events: DataFrame, orders: DataFrame, escrows: DataFrame) -> Replay:
    """Judge deduplicated lifecycle ``events`` (one row per event_id) against the stored state."""
    state = order_state(orders, escrows)
    joined = saved(_with_state(events, state), "lifecycle-calls")
    times = transition_times(joined)
    return Replay(judge_events(joined, times), times, state, joined)


def replay_verdicts(replay: Replay) -> DataFrame:
    return replay.verdicts.select("event_id", "order_id", "action", "error")


def error_summary(verdicts: DataFrame) -> DataFrame:
    """Events per calendar day, action and verdict (null: accepted)."""
    return (verdicts.groupBy(F.to_date("ts").alias("day"), "action", "error")
            .agg(F.count(F.lit(1)).alias("events")))


def merge_state(orders: DataFrame, escrows: DataFrame, final_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New snapshots of ``orders`` and ``escrows`` with the replayed state merged in."""
    fs = final_state
    new_orders = (orders.join(fs.select(F.col("order_id").alias("id"), F.col("status").alias("_status")),
                              "id", "left")
                  .withColumn("status", F.coalesce("_status", "status")).drop("_status")
                  .select(*orders.columns))
    keyed = orders.select(F.col("id").alias("order_id"), F.lower("contract").alias("_contract"))
    updates = fs.join(keyed, "order_id").drop("order_id", "status")
    cols = ["is_paid", "is_picked", "is_delivered", "courier", "store_amount", "courier_amount"]
    e = escrows.withColumn("_contract", F.lower("contract")).join(
        updates.select("_contract", *[F.col(c).alias("_n_" + c) for c in cols]), "_contract", "left")
    for c in cols:
        e = e.withColumn(c, F.when(F.col("_n_is_paid").isNotNull(), F.col("_n_" + c)).otherwise(F.col(c)))
    return new_orders, e.select(*escrows.columns)


def merge_calls(orders: DataFrame, escrows: DataFrame, times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New snapshots of ``orders`` and ``escrows`` after the accepted calls, given their transition times.

    The same tables as :func:`merge_state` makes from the final state, but only orders with accepted calls
    are joined to them, and no order is joined to its escrow.
    """
    after = state_after_calls()
    accepted = times.select(F.col("_key").alias("id"), "t_pay", "t_pick", "t_deliver", "pick_address")
    new_orders = orders.join(accepted, "id", "left").select(
        *[after[c].alias(c) if c == "status" else F.col(c) for c in orders.columns])
    changed = orders.select("id", F.lower("contract").alias("_contract")).join(accepted, "id").drop("id")
    new_escrows = escrows.withColumn("_contract", F.lower("contract")).join(changed, "_contract", "left").select(
        *[after.get(c, F.col(c)).alias(c) for c in escrows.columns])
    return new_orders, new_escrows
