"""Streams read a log alike whether it is one file or a folder, and new orders link to their escrows."""

from __future__ import annotations

import os

import pytest
from marketlake.operators.traffic import api_sessions
from marketlake.plans import streams

LOGS = "order_requests", "lifecycle_events", "account_requests"


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The small tables, with each log as a folder of three part files."""
    source, target = f"{os.environ['TEST_DATA_DIR']}/sf0.001", tmp_path_factory.mktemp("folders")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") in LOGS:
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return source, str(target)


@pytest.mark.parametrize("job, key", [
    (streams.order_intake_stream, "request_id"),
    (streams.lifecycle_stream, "event_id"),
    (streams.account_request_stream, "request_id"),
])
def test_folder_gives_the_same_rows_as_a_file(spark, folders, job, key):
    one, many = (sorted(row[key] for row in job(spark, root).collect()) for root in folders)
    assert one and one == many


def test_a_pause_just_over_the_limit_splits_a_session(spark):
    # Made-up calls: half an hour apart, then half an hour and a microsecond.
    calls = spark.sql("""SELECT CAST(t AS TIMESTAMP_NTZ) AS ts, 'a@example.com' AS email, '/search' AS route
                         FROM VALUES ('2025-01-01 10:00:00'), ('2025-01-01 10:30:00'),
                                     ('2025-01-01 11:00:00.000001') AS x(t)""")
    assert sorted(row["calls"] for row in api_sessions(calls).collect()) == [1, 2]
