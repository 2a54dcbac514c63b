"""Money arithmetic that does not depend on partitioning.

Stored prices are doubles. Summing doubles gives results that depend on the order rows meet in,
which differs with partitioning, so money is summed as a fixed-point decimal and converted back
to double only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,4)"


def money(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def sum_money(col: Column) -> Column:
    """Exact sum of money values, returned as a double."""
    return F.sum(col.cast("decimal(38,4)")).cast("double")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounded down (towards negative infinity), exact for any bigint."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b)).cast("bigint")


def share(amount: Column, percent: int) -> Column:
    """``percent`` per cent of a whole amount, rounded down."""
    return floor_div(amount * F.lit(percent), 100)
