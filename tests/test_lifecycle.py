"""The lifecycle replay against an event-by-event Python replay, plus a scripted sequence."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.operators import lifecycle as lc
from marketlake.plans import lifecycle as jobs
from marketlake.sources.tables import read_table
from tests.lifecycle_reference import replay


def _rows(root, table, where=""):
    cur = duckdb.sql(f"select * from '{root}/{table}.parquet' {where}")
    return [dict(zip(cur.columns, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_reference(spark, request, which):
    root = request.getfixturevalue(which)
    want, state = replay(_rows(root, "lifecycle_events"), _rows(root, "shop_orders"), _rows(root, "escrows"))
    got = {r.event_id: r.error for r in jobs.lifecycle_replay(spark, root).collect()}
    assert got == want
    final = {r.order_id: r for r in jobs.order_state_after_events(spark, root).collect()}
    assert set(final) == set(state)
    for key, s in state.items():
        f = final[key]
        assert (f.status, f.is_paid, f.is_picked, f.is_delivered, f.store_amount, f.courier_amount) == (
            s["status"], s["paid"], s["picked"], s["delivered"], s["store"], s["courier_amount"]), key


@pytest.mark.parametrize("action,job", [("pay", jobs.payment_application), ("pickup", jobs.pickup_application),
                                        ("deliver", jobs.delivery_application)])
def test_single_action_batches(spark, small_dir, action, job):
    events = _rows(small_dir, "lifecycle_events", f"where action = '{action}'")
    want, _ = replay(events, _rows(small_dir, "shop_orders"), _rows(small_dir, "escrows"))
    got = {r.event_id: r.error for r in job(spark, small_dir).collect()}
    assert got == want


def test_summary_and_lead_times(spark, small_dir):
    verdicts = jobs.lifecycle_replay(spark, small_dir)
    summary = jobs.lifecycle_error_summary(spark, small_dir).collect()
    assert sum(r.events for r in summary) == verdicts.count()
    leads = jobs.delivery_lead_times(spark, small_dir)
    accepted = verdicts.where((F.col("action") == "deliver") & F.col("error").isNull()).count()
    assert leads.count() == accepted
    assert leads.where(F.col("lead_seconds") != F.timestamp_diff(
        "SECOND", F.col("created_at"), F.col("delivered_at"))).count() == 0


def _golden(spark):
    """The scripted sequence: order 3 (price 12.00, unpaid, CREATED) and order 2 (PENDING)."""
    # Wallet addresses below are made up for the test.
    a, b, c, f = ("0x" + ch * 40 for ch in "abcf")
    orders = spark.createDataFrame([
        (2, 15.0, "PENDING", "0xK2", datetime.datetime(2024, 1, 2, 12), "ann@example.com"),
        (3, 12.0, "CREATED", "0xK3", datetime.datetime(2024, 1, 3, 12), "bob@example.com")],
        "id bigint, price double, status string, contract string, created_at timestamp_ntz, email string")
    escrows = spark.createDataFrame([
        ("0xk2", a, c, f, 15, 12, 3, True, False, False),
        ("0xk3", b, None, f, 12, 0, 0, False, False, False)],
        "contract string, customer string, courier string, owner string, order_amount bigint, "
        "store_amount bigint, courier_amount bigint, is_paid boolean, is_picked boolean, is_delivered boolean")
    script = [
        (1, "pay", None, b, "ok", 100, "Missing order id."),
        (2, "pay", "99", b, "ok", 100, "Invalid order id."),
        (3, "pickup", "3", c, None, None, "Transfer not complete."),
        (4, "deliver", "3", b, "missing_keys", None, "Invalid order id."),
        (5, "pay", "3", b, "missing_keys", 100, "Missing keys."),
        (6, "pay", "3", b, "invalid", 0, "Invalid credentials."),
        (7, "pay", "3", b, "ok", 11, "Insufficient funds."),
        (8, "pay", " 3 ", a, "ok", 12, None),
        (9, "pay", "3", b, "ok", 0, "Insufficient funds."),
        (10, "pay", "3", b, "ok", 100, "Transfer already complete."),
        (11, "pickup", "3", None, None, None, "Missing address."),
        (12, "pickup", "3", "0x12", None, None, "Invalid address."),
        (13, "pickup", "3", c.upper().replace("0X", "0x"), None, None, None),
        (14, "pickup", "3", c, None, None, "Invalid order id."),
        (15, "deliver", "3", b, "missing_passphrase", None, "Missing passphrase."),
        (16, "deliver", "3", a, "ok", None, "Invalid customer account."),
        (17, "deliver", "3", b.upper().replace("0X", "0x"), "ok", None, None),
        (18, "deliver", "2", a, "ok", None, "Delivery not complete."),
        (19, "pay", "3.0", b, "ok", 100, "Invalid order id."),
        (20, "pay", "", b, "ok", 100, "Invalid order id."),
    ]
    events = spark.createDataFrame(
        [(e, datetime.datetime(2024, 2, 1) + datetime.timedelta(hours=e), act, oid, addr, cs,
          None if bal is None else decimal.Decimal(bal))
         for e, act, oid, addr, cs, bal, _ in script],
        "event_id bigint, ts timestamp_ntz, action string, order_id string, address string, "
        "credential_status string, balance decimal(38,0)")
    return orders, escrows, events, {e: err for e, *_, err in script}, c


def test_scripted_sequence(spark):
    orders, escrows, events, want, courier = _golden(spark)
    result = lc.replay_lifecycle(events, orders, escrows)
    assert {r.event_id: r.error for r in result.verdicts.collect()} == want
    state = {r.order_id: r for r in result.final_state().collect()}
    s3 = state[3]
    assert (s3.status, s3.is_paid, s3.is_picked, s3.is_delivered, s3.store_amount, s3.courier_amount,
            s3.courier) == ("COMPLETE", True, True, True, 9, 2, courier)
    assert state[2].status == "PENDING" and not state[2].is_delivered
    new_orders, new_escrows = lc.merge_state(orders, escrows, result.final_state())
    assert {r.id: r.status for r in new_orders.collect()} == {2: "PENDING", 3: "COMPLETE"}
    e3 = [r for r in new_escrows.collect() if r.contract == "0xk3"][0]
    assert (e3.is_delivered, e3.store_amount, e3.courier_amount) == (True, 9, 2)


def test_accepted_calls_merge_as_the_final_state_does(spark, small_dir):
    orders, escrows = (read_table(spark, small_dir, name) for name in ("shop_orders", "escrows"))
    result = lc.replay_lifecycle(read_table(spark, small_dir, "lifecycle_events").dropDuplicates(["event_id"]), orders, escrows)
    want = lc.merge_state(orders, escrows, result.final_state())
    got = lc.merge_calls(orders, escrows, result.times)
    for new, old, stored in zip(got, want, (orders, escrows), strict=True):
        assert new.exceptAll(old).count() == old.exceptAll(new).count() == 0
        assert new.columns == stored.columns and new.exceptAll(stored).count() > 0


def test_revenue_split_laws(spark, small_dir):
    from marketlake.plans.reports import revenue_split
    rows = revenue_split(spark, small_dir).collect()
    paid = {r[0] for r in duckdb.sql(
        f"select contract from '{small_dir}/escrows.parquet' where is_paid").fetchall()}
    for r in rows:
        if r.contract in paid:
            assert r.store_share + r.courier_share + r.residual == r.order_amount
            assert r.residual == (0 if r.order_amount % 5 == 0 else 1)
        else:
            assert (r.store_share, r.courier_share, r.residual) == (0, 0, 0)
