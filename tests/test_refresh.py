"""One run over all logs against plain-Python stages, and changes that show as a whole or not at all."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from marketlake.operators.refresh import TABLES, order_overview, refresh_shop
from marketlake.plans.refresh import refresh_into
from marketlake.sources.tables import SCHEMAS, read_table
from marketlake.sources.versions import Change, newest_version, read_version
from tests import catalog_reference, intake_reference, lifecycle_reference


def _rows(root, table):
    found = duckdb.sql(f"select * from '{root}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_matches_the_stages_in_plain_python(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    t = {name: _rows(root, name) for name in (*TABLES, "catalog_lines", "order_requests", "lifecycle_events")}
    _, files, products, categories, links = catalog_reference.upload(
        [(r["file"], r["line_no"], r["line"]) for r in t["catalog_lines"]],
        [(r["id"], r["name"]) for r in t["products"]], [(r["id"], r["name"]) for r in t["categories"]])
    prices = {r["id"]: r["price"] for r in t["products"]} | {p[0]: p[4] for p in products}
    requests = {r["request_id"]: r for r in t["order_requests"]}
    verdicts, lines = intake_reference.judge({k: (r["requests"], r["address"]) for k, r in requests.items()}, prices,
                                             max(r["id"] for r in t["shop_orders"]) + 1)
    orders, escrows = list(t["shop_orders"]), list(t["escrows"])
    for k, (error, price, amount, order) in verdicts.items():
        if error is None:
            orders.append(dict(id=order, price=price, status="CREATED", contract=f"new {order}", email=requests[k]["email"]))
            escrows.append(dict(contract=f"new {order}", customer=requests[k]["address"], courier=None, is_paid=False,
                                is_picked=False, is_delivered=False, order_amount=amount, store_amount=0, courier_amount=0))
    calls, state = lifecycle_reference.replay(t["lifecycle_events"], orders, escrows)
    held = Counter([r["order_id"] for r in t["order_lines"]] + [x[0] for x in lines])
    stored = {r["id"] for r in t["shop_orders"]}
    want = {}
    for o in orders:
        s = state.get(o["id"])
        want[o["id"]] = (o["id"] not in stored, o["email"], held[o["id"]], s["status"] if s else o["status"],
                         *((s["paid"], s["picked"], s["delivered"]) if s else (None, None, None)))

    got = refresh_into(spark, root, scratch).collect()
    assert {r.order_id: (r.created, r.email, r.lines, r.status, r.is_paid, r.is_picked, r.is_delivered) for r in got} == want
    assert len(got) == len(want) and any(r.created for r in got)
    new = read_version(spark, scratch)
    assert new["products"].count() == len(t["products"]) + len(products)
    assert new["categories"].count() == len(t["categories"]) + len(categories)
    assert new["product_categories"].count() == len(t["product_categories"]) + len(links)
    assert {r.file: r.error for r in new["rejected_files"].collect()} == {k: v[2] for k, v in files.items() if not v[1]}
    assert {r.request_id: r.error for r in new["rejected_requests"].collect()} == {k: v[0] for k, v in verdicts.items() if v[0]}
    assert {r.event_id: r.error for r in new["rejected_calls"].collect()} == {k: v for k, v in calls.items() if v}
    assert new["escrows"].where("owner IS NULL").count() == 0


BUYER, COURIER, OWNER = ("0x" + c * 40 for c in "abc")


def _small_shop(spark):
    """A made-up shop with one product and one delivered order, and an upload, a request and calls for it."""
    at = datetime.datetime(2025, 1, 1)
    rows = {
        "products": [(1, "Tea", 3.5)], "categories": [(1, "Drinks")], "product_categories": [(1, 1, 1)],
        "shop_orders": [(1, 7.0, "COMPLETE", "0x" + "1" * 40, at, "a@example.com")], "order_lines": [(1, 1, 1, 2)],
        "escrows": [("0x" + "1" * 40, BUYER, COURIER, OWNER.upper().replace("0X", "0x"), 7, 5, 1, True, True, True)],
        "catalog_lines": [("new.csv", 0, "Drinks|Hot,Coffee,10"), ("bad.csv", 0, "Drinks,Tea,1")],
        "order_requests": [(1, at, "b@example.com", BUYER, '[{"id":2,"quantity":3}]'), (2, at, "b@example.com", BUYER, "[]")],
        "lifecycle_events": [
            (1, at, "pay", "2", BUYER, "ok", decimal.Decimal(30)), (2, at, "pickup", "2", COURIER, None, None),
            (3, at, "deliver", "2", BUYER, "ok", None), (4, at, "deliver", "2", BUYER, "ok", None)],
    }
    return {name: spark.createDataFrame(x, SCHEMAS[name]) for name, x in rows.items()}


LOGS = "catalog_lines", "order_requests", "lifecycle_events"


def test_a_new_order_for_a_new_product_is_paid_out_to_the_owner(spark, scratch):
    shop = _small_shop(spark)
    new = refresh_shop(shop, *(shop[x] for x in LOGS), Change(spark, scratch))
    (row,) = order_overview(shop["shop_orders"], new).where("created").collect()
    assert tuple(row) == (2, True, "b@example.com", 30.0, 1, "COMPLETE", True, True, True)
    (escrow,) = new["escrows"].where("order_amount = 30").collect()
    assert (escrow.owner, escrow.courier, escrow.store_amount, escrow.courier_amount) == (OWNER, COURIER, 24, 6)
    assert [r.error for r in new["rejected_calls"].collect()] == ["Invalid order id."]


def test_empty_logs_leave_the_shop_as_it_is(spark, scratch, tiny_dir):
    shop = {name: read_table(spark, tiny_dir, name) for name in TABLES}
    new = refresh_shop(shop, *(spark.createDataFrame([], SCHEMAS[x]) for x in LOGS), Change(spark, scratch))
    for name in TABLES:
        assert new[name].exceptAll(shop[name]).count() == shop[name].exceptAll(new[name]).count() == 0, name


def test_a_stopped_run_changes_no_table(spark, scratch, monkeypatch):
    shop = _small_shop(spark)
    refresh_shop(shop, *(shop[x] for x in LOGS), Change(spark, scratch))
    before = newest_version(spark, scratch)
    assert before[0] == 1 and set(TABLES) < set(before[1])
    write = Change.write

    def stop_at_escrows(self, name, table):
        if name == "escrows":
            raise InterruptedError(name)
        return write(self, name, table)

    monkeypatch.setattr(Change, "write", stop_at_escrows)
    with pytest.raises(InterruptedError):
        refresh_shop(read_version(spark, scratch), *(shop[x] for x in LOGS), Change(spark, scratch))
    assert newest_version(spark, scratch) == before
    # Nor does a version whose row was never finished.
    os.makedirs(f"{scratch}/versions/2-stopped/_temporary/0")
    assert newest_version(spark, scratch) == before
    monkeypatch.undo()
    change = Change(spark, scratch)
    change.write("products", shop["products"])
    assert change.publish() == 2
    number, tables = newest_version(spark, scratch)
    assert number == 2 and tables["escrows"] == before[1]["escrows"] and tables["products"] != before[1]["products"]
