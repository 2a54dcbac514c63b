"""Steps through the shop against a walk over each caller's calls."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import duckdb
import pytest

from marketlake.operators.journeys import PURCHASE_STEPS, customer_journey_funnel
from marketlake.plans import accounts as jobs


def funnel(calls):
    """calls: (email, route, ts) of customers."""
    own = defaultdict(lambda: defaultdict(list))
    for email, route, ts in calls:
        own[email][route].append(ts)
    months = defaultdict(lambda: [0, 0, 0, 0])
    for routes in own.values():
        at, month = datetime.datetime.min, None
        for k, route in enumerate(PURCHASE_STEPS.values()):
            at = min((ts for ts in routes[route] if ts >= at), default=None)
            if at is None:
                break
            month = month or at.date().replace(day=1)
            months[month][k] += 1
    return {(month, *counts) for month, counts in months.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_funnel_matches_a_walk(spark, request, which):
    root = request.getfixturevalue(which)
    calls = duckdb.sql(f"select email, route, ts from '{root}/api_calls.parquet' where email is not null and role = 'customer'")
    assert set(map(tuple, jobs.customer_journey_funnel(spark, root).collect())) == funnel(calls.fetchall())


def test_equal_times_and_repeated_steps(spark):
    # Made-up calls: few moments, so that many steps share one.
    draw = random.Random(9)
    start = datetime.datetime(2025, 1, 30)
    calls = [(draw.choice(["a", "A", "b", "c", "d", "e", "f"]), draw.choice([*PURCHASE_STEPS.values(), "/status"]),
              start + datetime.timedelta(days=draw.randrange(5))) for _ in range(60)]
    frame = spark.createDataFrame([(*c, "customer") for c in calls] + [("g", "/search", start, "courier"), (None, "/search", start, "customer")],
                                  "email string, route string, ts timestamp_ntz, role string")
    got = set(map(tuple, customer_journey_funnel(frame).collect()))
    assert got == funnel(calls) and len(got) == 2
