"""How far callers get through steps that follow each other.

A step is reached at the earliest call to its route that isn't before the moment the previous step was
reached. So each step is a grouped minimum over its own calls, compared with the minimum before it;
Spark combines these map-side, and no caller's calls are gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.accounts import route_admits

# Each step's column and the route that reaches it.
PURCHASE_STEPS = {"searched": "/search", "ordered": "/order", "paid": "/pay", "confirmed": "/delivered"}


def reached_steps(calls: DataFrame, steps: dict[str, str]) -> DataFrame:
    """(email, one column per step): when each caller who took the first step reached each of them, or null."""
    reached, previous = None, None
    for step, route in steps.items():
        own = calls.where(F.col("route") == route).select("email", "ts")
        if reached is None:
            reached = own.groupBy("email").agg(F.min("ts").alias(step))
        else:
            later = own.join(reached.select("email", previous), "email").where(F.col("ts") >= F.col(previous))
            reached = reached.join(later.groupBy("email").agg(F.min("ts").alias(step)), "email", "left")
        previous = step
    return reached


def customer_journey_funnel(calls: DataFrame) -> DataFrame:
    """Per month of the first search: the callers who searched, ordered, paid and confirmed a delivery."""
    admitted = calls.where(F.col("email").isNotNull() & route_admits(F.col("route"), F.col("role")))
    reached = reached_steps(admitted, PURCHASE_STEPS)
    return (reached.groupBy(F.trunc("searched", "month").alias("month"))
            .agg(*[F.count(step).alias(step) for step in PURCHASE_STEPS]))
