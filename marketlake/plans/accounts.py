"""Account and API-traffic jobs over the logged requests and stored accounts in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import account_history as ah
from marketlake.operators import accounts as ac
from marketlake.operators import journeys as jo
from marketlake.operators import traffic as tr
from marketlake.sources.tables import read_table


def account_registration(spark: SparkSession, root: str) -> DataFrame:
    return ac.register_accounts(read_table(spark, root, "account_requests"),
                                read_table(spark, root, "accounts")).verdicts


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    return ac.login_audit(read_table(spark, root, "account_requests"), read_table(spark, root, "accounts"))


def account_deletion(spark: SparkSession, root: str) -> DataFrame:
    return ac.delete_accounts(read_table(spark, root, "account_requests"),
                              read_table(spark, root, "accounts")).verdicts


def accounts_after_requests(spark: SparkSession, root: str) -> DataFrame:
    history = ah.replay_accounts(read_table(spark, root, "account_requests"), read_table(spark, root, "accounts"))
    return history.accounts.drop("credential")


def access_gate(spark: SparkSession, root: str) -> DataFrame:
    return ac.access_gate(read_table(spark, root, "api_calls"))


def login_failure_bursts(spark: SparkSession, root: str, min_failures: int = 2) -> DataFrame:
    requests = read_table(spark, root, "account_requests")
    audit = ac.login_audit(requests, read_table(spark, root, "accounts"))
    return ac.login_failure_bursts(audit, requests, min_failures)


def api_traffic_by_route_hour(spark: SparkSession, root: str) -> DataFrame:
    return tr.traffic_by_route_hour(read_table(spark, root, "api_calls"))


def api_sessions(spark: SparkSession, root: str) -> DataFrame:
    return tr.api_sessions(read_table(spark, root, "api_calls"))


def approx_daily_active_callers(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_daily_active_callers(read_table(spark, root, "api_calls"))


def customer_journey_funnel(spark: SparkSession, root: str) -> DataFrame:
    return jo.customer_journey_funnel(read_table(spark, root, "api_calls"))
