"""Money movements, courier times and failed payments against an event-by-event replay."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.functions.ids import consecutive_ids, running_total
from marketlake.operators import lifecycle as lc
from marketlake.operators import settlement
from marketlake.plans import lifecycle as jobs
from marketlake.sources.tables import read_log, read_table
from tests.lifecycle_reference import replay


def _rows(root, table):
    found = duckdb.sql(f"select * from '{root}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def _normal(address):
    digits = (address or "").removeprefix("0x")
    return f"0x{digits.lower()}" if len(digits) == 40 and all(c in "0123456789abcdefABCDEF" for c in digits) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request):
    import os
    root = f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    events, orders, escrows = (_rows(root, t) for t in ("lifecycle_events", "shop_orders", "escrows"))
    verdicts, state = replay(events, orders, escrows)
    return root, {e["event_id"]: e for e in events}, {o["id"]: o for o in orders}, escrows, verdicts, state


def _order(event):
    return int(event["order_id"].strip())


def test_ledger_matches_a_replay(spark, shop):
    root, events, orders, escrows, verdicts, state = shop
    owner = {e["contract"].lower(): e["owner"] for e in escrows}
    held = sum(e["order_amount"] - (e["store_amount"] + e["courier_amount"] if e["is_delivered"] else 0)
               for e in escrows if e["is_paid"])
    want = []
    for k in sorted(events):
        event = events[k]
        if verdicts[k] is not None or event["action"] == "pickup":
            continue
        order = _order(event)
        s, contract = state[order], orders[order]["contract"]
        if event["action"] == "pay":
            moves = [("escrow", _normal(event["address"]), _normal(contract), s["amount"], 1)]
        else:
            moves = [("owner", _normal(contract), _normal(owner[contract.lower()]), s["store"], -1),
                     ("courier", _normal(contract), _normal(s["courier"]), s["courier_amount"], -1)]
        for party, source, target, amount, sign in moves:
            held += sign * amount
            want.append((k, party, event["ts"], order, source, target, amount, held))
    got = [tuple(r) for r in jobs.settlement_ledger(spark, root).collect()]
    assert sorted(got) == sorted(want) and want
    # The same total, carried over ranges of a few events.
    replayed = lc.replay_lifecycle(read_log(spark, root, "lifecycle_events"), read_table(spark, root, "shop_orders"),
                                   read_table(spark, root, "escrows"))
    small = settlement.settlement_ledger(replayed, read_table(spark, root, "escrows"), bucket_width=50)
    assert sorted(map(tuple, small.collect())) == sorted(want)


def test_courier_times_match_a_replay(spark, shop):
    root, events, _, _, verdicts, _ = shop
    picked, times = {}, defaultdict(list)
    for k in sorted(events):
        event = events[k]
        if verdicts[k] is None and event["action"] == "pickup":
            picked[_order(event)] = event
        elif verdicts[k] is None and event["action"] == "deliver" and _order(event) in picked:
            start = picked[_order(event)]
            times[_normal(start["address"])].append((event["ts"] - start["ts"]).total_seconds())
    got = {r.courier: r for r in jobs.courier_delivery_times(spark, root).collect()}
    assert set(got) == set(times) and times
    for courier, seconds in times.items():
        r = got[courier]
        assert (r.deliveries, r.min_seconds, r.max_seconds) == (len(seconds), min(seconds), max(seconds))
        assert r.avg_seconds == pytest.approx(sum(seconds) / len(seconds))


def test_failed_payments_match_a_replay(spark, shop):
    root, events, _, _, verdicts, state = shop
    failed, want = defaultdict(list), {}
    for k in sorted(events):
        event = events[k]
        if event["action"] != "pay" or verdicts[k] in ("Missing order id.", "Invalid order id."):
            continue
        if verdicts[k] is None:
            calls = failed.pop(_order(event), [])
            for error in {e for e, _ in calls}:
                own = [_normal(a) for e, a in calls if e == error]
                want[_order(event), error] = (len(own), sorted(set(own) - {None}))
        else:
            failed[_order(event)].append((verdicts[k], event["address"]))
    got = {(r.order_id, r.error): (r.calls, r.wallets) for r in jobs.payment_retry_patterns(spark, root).collect()}
    assert got == want and want


def test_ids_and_totals_over_many_small_files(spark):
    rows = [(f"file-{k % 97:03d}", k // 97, k % 5) for k in range(1500)]
    frame = spark.createDataFrame(rows, "file string, line_no bigint, v bigint").repartition(5)
    numbered = consecutive_ids(frame, ["file", "line_no"], 10, "id", bucket_width=4).collect()
    assert [(r.file, r.line_no) for r in sorted(numbered, key=lambda r: r.id)] == sorted(r[:2] for r in rows)
    assert {r.id for r in numbered} == set(range(10, 1510))
    total, want = 3, {}
    for file, line, v in sorted(rows):
        total += v
        want[file, line] = total
    summed = running_total(frame, ["file", "line_no"], F.col("v"), 3, "total", bucket_width=4)
    assert {(r.file, r.line_no): r.total for r in summed.collect()} == want
