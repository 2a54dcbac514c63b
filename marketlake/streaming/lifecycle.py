"""Pay, pickup and deliver events applied online, with per-order state across micro-batches.

Events are joined (stream–static) to the stored order and escrow state, grouped by buckets of
orders and handed to ``applyInPandasWithState``. Each bucket's rows in a micro-batch are sorted by
event id and applied one by one with the same rules as the batch replay in
:mod:`marketlake.operators.lifecycle`; the state of each order (status, flags, last applied event
id) lives in the checkpointed state store, so a restart resumes where it stopped. Handing over a
group takes far longer than judging an event, so the number of groups is bounded and doesn't grow
with the orders.

An event at or below the last event id applied to its order (a redelivery) is not applied again
and produces no row. An event with a missing or unparsable order id has an entry of its own, which
only tells that it was seen. State is kept after an order completes, so late repeats are still
judged against the current state rather than the stored one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.operators.lifecycle import order_state, parse_order_key
from marketlake.streaming.common import read_log_stream, read_output, run_available

NO_KEY = -1
#: Groups of orders that keep their state together. A checkpoint can only be resumed with the same number.
BUCKETS = 1 << 12
_ADDRESS = re.compile(r"(?:0x)?[0-9a-fA-F]{40}")

VERDICT_SCHEMA = ("event_id bigint, ts timestamp_ntz, order_id string, action string, error string, "
                  "order_key bigint")
STATE_FIELDS = ("order_key", "known", "status", "price", "customer", "paid", "picked", "last_event")
STATE_SCHEMA = ("orders array<struct<order_key: bigint, known: boolean, status: string, price: double, "
                "customer: string, paid: boolean, picked: boolean, last_event: bigint>>")


def _keys_error(status) -> str | None:
    if status is None or status == "missing_keys":
        return "Missing keys."
    if status == "missing_passphrase":
        return "Missing passphrase."
    if status != "ok":
        return "Invalid credentials."
    return None


def _judge(s: dict, action: str, address, credential_status, balance) -> str | None:
    """Judge one event on order state ``s`` and apply it when accepted."""
    if action == "pay":
        err = _keys_error(credential_status)
        if err is None and (balance is None or float(balance) < s["price"]):
            err = "Insufficient funds."
        if err is None and s["paid"]:
            err = "Transfer already complete."
        if err is None:
            s["paid"] = True
        return err
    if action == "pickup":
        if s["status"] != "CREATED":
            return "Invalid order id."
        if address is None or address == "":
            return "Missing address."
        if not _ADDRESS.fullmatch(address):
            return "Invalid address."
        if not s["paid"]:
            return "Transfer not complete."
        s["status"], s["picked"] = "PENDING", True
        return None
    if action == "deliver":
        if s["status"] != "PENDING":
            return "Invalid order id."
        err = _keys_error(credential_status)
        if err is None and (address is None or s["customer"] is None
                            or address.lower() != s["customer"].lower()):
            err = "Invalid customer account."
        if err is None and not s["paid"]:
            err = "Transfer not complete."
        if err is None and not s["picked"]:
            err = "Delivery not complete."
        if err is None:
            s["status"] = "COMPLETE"
        return err
    return "Invalid order id."


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def _stored_state(row) -> dict:
    """The state of an order whose first event this is."""
    known = row.order_key > NO_KEY and _none(row.s_order_id) is not None
    return dict(order_key=int(row.order_key), known=known, status=_none(row.s_status), price=_none(row.s_price),
                customer=_none(row.s_customer), paid=bool(row.s_is_paid) if known else False,
                picked=bool(row.s_is_picked) if known else False, last_event=None)


def _apply_events(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("event_id", kind="stable")
    orders = {row[0]: dict(zip(STATE_FIELDS, row, strict=True)) for row in state.get[0]} if state.exists else {}
    out = []
    for row in pdf.itertuples(index=False):
        s = orders.get(row.order_key)
        if s is None:
            s = orders[row.order_key] = _stored_state(row)
        if s["last_event"] is not None and row.event_id <= s["last_event"]:
            continue
        s["last_event"] = int(row.event_id)
        raw = _none(row.order_id)
        if raw is None:
            err = "Missing order id."
        elif not s["known"]:
            err = "Invalid order id."
        else:
            err = _judge(s, row.action, _none(row.address), _none(row.credential_status), _none(row.balance))
        out.append((row.event_id, row.ts, raw, row.action, err, None if row.order_key <= NO_KEY else row.order_key))
    state.update(([tuple(s[name] for name in STATE_FIELDS) for s in orders.values()],))
    if out:
        verdicts = pd.DataFrame(out, columns=["event_id", "ts", "order_id", "action", "error", "order_key"], dtype=object)
        yield verdicts.astype({"event_id": "int64", "ts": pdf["ts"].dtype, "order_key": "Int64"})


def lifecycle_verdict_stream(events: DataFrame, state: DataFrame) -> DataFrame:
    """Streaming verdicts for a stream of lifecycle events against static order state.

    Events without a usable order id need no order's state, so each counts as an order of its own:
    late ones are judged too, and no task gets them all.
    """
    static = state.select(*[F.col(c).alias("s_" + c) for c in
                            ("order_id", "status", "price", "customer", "is_paid", "is_picked")])
    keyed = events.withColumn("order_key", F.coalesce(
        parse_order_key(F.col("order_id")), F.lit(NO_KEY) - F.col("event_id"), F.lit(NO_KEY)))
    joined = keyed.join(static, keyed["order_key"] == static["s_order_id"], "left")
    bucketed = joined.withColumn("bucket", F.pmod(F.xxhash64("order_key"), F.lit(BUCKETS)))
    return bucketed.groupBy("bucket").applyInPandasWithState(
        _apply_events, VERDICT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run_lifecycle_stream(spark: SparkSession, source_root: str, orders: DataFrame, escrows: DataFrame,
                         output_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every lifecycle event file available under ``source_root`` and return all verdicts
    appended to ``output_path`` so far (earlier runs with the same checkpoint included)."""
    events = read_log_stream(spark, source_root, "lifecycle_events", max_files_per_trigger)
    verdicts = lifecycle_verdict_stream(events, order_state(orders, escrows))
    query = (verdicts.writeStream.format("parquet").outputMode("append")
             .option("path", output_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    run_available(query)
    return read_output(spark, output_path, verdicts.schema)


def live_product_sales(spark: SparkSession, verdict_path: str, order_lines: DataFrame,
                       output_path: str, checkpoint_path: str) -> DataFrame:
    """Running units delivered per product, fed by the lifecycle verdict output as a stream.

    Each accepted deliver event adds its order's lines once; the running sums live in the
    checkpointed aggregation state and the full table is rewritten after every micro-batch.
    """
    schema = spark.read.parquet(verdict_path).schema
    accepted = (spark.readStream.schema(schema).parquet(verdict_path)
                .where((F.col("action") == "deliver") & F.col("error").isNull())
                .select(F.col("order_key").alias("order_id")))
    lines = order_lines.select("order_id", "product_id", "quantity")
    totals = (accepted.join(lines, "order_id")
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    run_available(query)
    return spark.read.parquet(output_path)
