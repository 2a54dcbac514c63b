"""API traffic reports: calls per route and hour, caller sessions, daily active callers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import hour_start
from marketlake.operators.accounts import route_admits

SESSION_GAP_SECONDS = 30 * 60


def traffic_by_route_hour(calls: DataFrame) -> DataFrame:
    """Calls of each route and clock hour, and how many of them the route's role check denies."""
    return (calls.groupBy("route", hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(~route_admits(F.col("route"), F.col("role"))).alias("denied")))


def api_sessions(calls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per caller, split where the caller is idle for more than ``gap_seconds``.

    Uses Spark's session windows: each call opens a window ending ``gap`` later and overlapping
    or touching windows of one caller merge, so calls exactly ``gap_seconds`` apart stay in one
    session and any longer pause splits. Calls of
    the same caller and instant are combined before the shuffle; sessions are merged after it.
    """
    gap = f"{gap_seconds * 1_000_000} microseconds"
    return (calls.where(F.col("email").isNotNull())
            .groupBy("email", F.session_window("ts", gap).alias("_session"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("calls"),
                 F.size(F.collect_set("route")).cast("bigint").alias("routes"))
            .select("email", "session_start", "session_end", "calls", "routes"))


def approx_daily_active_callers(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per day (HyperLogLog++), with the exact number of calls."""
    return (calls.where(F.col("email").isNotNull())
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("email", rsd).cast("double").alias("callers"),
                 F.count(F.lit(1)).alias("calls")))


# Reference SQL, over the call log as a view under its own name.

APPROX_DAILY_ACTIVE_CALLERS_EXACT_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(COUNT(DISTINCT email) AS DOUBLE) AS callers, COUNT(*) AS calls
FROM api_calls WHERE email IS NOT NULL GROUP BY 1
"""

API_SESSIONS_SQL = """
WITH instants AS (SELECT email, ts, COUNT(*) AS n FROM api_calls WHERE email IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, CASE WHEN date_diff('second', LAG(ts) OVER (PARTITION BY email ORDER BY ts), ts) <= 1800
                          THEN 0 ELSE 1 END AS new_session FROM instants),
numbered AS (SELECT *, SUM(new_session) OVER (PARTITION BY email ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s
             FROM marked),
routes AS (SELECT c.email, n.s, COUNT(DISTINCT c.route) AS routes
           FROM api_calls c JOIN numbered n ON n.email = c.email AND n.ts = c.ts GROUP BY 1, 2)
SELECT n.email, MIN(n.ts) AS session_start, MAX(n.ts) AS session_end, CAST(SUM(n.n) AS BIGINT) AS calls,
       CAST(ANY_VALUE(r.routes) AS BIGINT) AS routes
FROM numbered n JOIN routes r ON r.email = n.email AND r.s = n.s GROUP BY n.email, n.s
"""

API_TRAFFIC_BY_ROUTE_HOUR_SQL = """
SELECT route, date_trunc('hour', ts) AS hour_start, COUNT(*) AS calls,
  COUNT(*) FILTER (WHERE NOT CASE
    WHEN route IN ('/update', '/product_statistics', '/category_statistics') THEN COALESCE(role = 'owner', FALSE)
    WHEN route IN ('/search', '/order', '/status', '/pay', '/delivered') THEN COALESCE(role = 'customer', FALSE)
    WHEN route IN ('/orders_to_deliver', '/pick_up_order') THEN COALESCE(role = 'courier', FALSE)
    WHEN route = '/delete' THEN COALESCE(contains(role, 'owner') OR contains(role, 'customer')
                                         OR contains(role, 'courier'), FALSE)
    ELSE TRUE END) AS denied
FROM api_calls GROUP BY 1, 2
"""
