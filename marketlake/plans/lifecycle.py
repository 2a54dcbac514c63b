"""Lifecycle jobs over the logged pay, pickup and deliver calls and the stored tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import lifecycle as lc
from marketlake.operators import settlement as se
from marketlake.sources.tables import read_log, read_table


def _replay(spark: SparkSession, root: str, action: str | None = None) -> lc.Replay:
    events = read_log(spark, root, "lifecycle_events")
    if action is not None:
        events = events.where(F.col("action") == action)
    return lc.replay_lifecycle(events, read_table(spark, root, "shop_orders"),
                               read_table(spark, root, "escrows"))


def lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    return lc.replay_verdicts(_replay(spark, root))


def payment_application(spark: SparkSession, root: str) -> DataFrame:
    return lc.replay_verdicts(_replay(spark, root, "pay"))


def pickup_application(spark: SparkSession, root: str) -> DataFrame:
    return lc.replay_verdicts(_replay(spark, root, "pickup"))


def delivery_application(spark: SparkSession, root: str) -> DataFrame:
    return lc.replay_verdicts(_replay(spark, root, "deliver"))


def order_state_after_events(spark: SparkSession, root: str) -> DataFrame:
    return _replay(spark, root).final_state()


def delivery_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return _replay(spark, root).deliveries()


def lifecycle_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return lc.error_summary(_replay(spark, root).verdicts)


def settlement_ledger(spark: SparkSession, root: str) -> DataFrame:
    return se.settlement_ledger(_replay(spark, root), read_table(spark, root, "escrows"))


def courier_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    return se.courier_delivery_times(_replay(spark, root))


def payment_retry_patterns(spark: SparkSession, root: str) -> DataFrame:
    return se.payment_retry_patterns(_replay(spark, root))
