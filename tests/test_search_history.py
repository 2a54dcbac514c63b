"""Search and order views on a small hand-made shop, and order history against plain Python."""

from __future__ import annotations

import datetime
import json

import duckdb
import pytest

from marketlake.functions.text import fold_text, like_term_regex
from marketlake.operators.history import deliver_queue_json, order_history
from marketlake.operators.search import category_search, product_search
from marketlake.plans import reports

PRODUCTS = [(1, "Green Tea", 3.5), (2, "Coffee", 7.25), (3, "Bread", 1.5), (4, "Tea Cake", 4.0), (5, "Hammer", 12.0)]
CATEGORIES = [(1, "Drinks"), (2, "Tea"), (3, "bakery"), (4, "Sweets"), (5, "Tools"), (6, "Empty")]
LINKS = [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 3), (5, 4, 3), (6, 4, 4), (7, 5, 5)]


@pytest.fixture(scope="module")
def shop(spark):
    return (spark.createDataFrame(PRODUCTS, "id bigint, name string, price double"),
            spark.createDataFrame(CATEGORIES, "id bigint, name string"),
            spark.createDataFrame(LINKS, "id bigint, product_id bigint, category_id bigint"))


@pytest.mark.parametrize("name,category,cats,products", [
    ("", "", {"Drinks", "Tea", "bakery", "Sweets", "Tools"}, {1: ["Drinks", "Tea"], 2: ["Drinks"], 3: ["bakery"],
                                                              4: ["bakery", "Sweets"], 5: ["Tools"]}),
    ("tea", "", {"Drinks", "Tea", "bakery", "Sweets"}, {1: ["Drinks", "Tea"], 4: ["bakery", "Sweets"]}),
    ("tea", "sweet", {"Sweets"}, {4: ["bakery", "Sweets"]}),
    ("c_f", "", {"Drinks"}, {2: ["Drinks"]}),
    ("", "empty", set(), {}),
    ("T%a", "", {"Drinks", "Tea", "bakery", "Sweets"}, {1: ["Drinks", "Tea"], 4: ["bakery", "Sweets"]}),
    ("%", "%", {"Drinks", "Tea", "bakery", "Sweets", "Tools"}, None),
    ("grèèn", "DRÍNKS", {"Drinks"}, {1: ["Drinks", "Tea"]}),
])
def test_golden_search(shop, name, category, cats, products):
    p, c, pc = shop
    assert {r.name for r in category_search(p, c, pc, name, category).collect()} == cats
    got = {r.id: r.categories for r in product_search(p, c, pc, name, category).collect()}
    if products is not None:
        assert got == products


def test_term_escapes():
    assert like_term_regex("") is None and like_term_regex("%%") is None
    assert like_term_regex("50\\%") == "(?s)50\\%"
    assert like_term_regex("a_b") == "(?s)a.b"
    assert fold_text("ÆØÅ ß Łódź") == "aeoa ss lodz"


def test_search_matches_python_on_tables(spark, small_dir):
    import re
    names = dict(duckdb.sql(f"select id, name from '{small_dir}/products.parquet'").fetchall())
    linked = {r[0] for r in duckdb.sql(f"select distinct product_id from '{small_dir}/product_categories.parquet' pc "
                                       f"join '{small_dir}/categories.parquet' c on c.id = pc.category_id").fetchall()}
    for term in ["tea", "TEA", "%_o", "50\\%", "ø", "_"]:
        regex = like_term_regex(term)
        want = {i for i, n in names.items() if i in linked and (regex is None or re.search(regex[4:], fold_text(n), re.S))}
        got = {r.id for r in reports.product_search(spark, small_dir, name_term=term).collect()}
        assert got == want, term


def test_history_matches_python(spark, small_dir):
    q = duckdb.sql
    names = {i: (n, p) for i, n, p in q(f"select id, name, price from '{small_dir}/products.parquet'").fetchall()}
    cats = dict(q(f"select id, name from '{small_dir}/categories.parquet'").fetchall())
    per_product = {}
    for pid, cid in q(f"select product_id, category_id from '{small_dir}/product_categories.parquet'").fetchall():
        if cid in cats:
            per_product.setdefault(pid, set()).add(cid)
    lines = {}
    for lid, oid, pid, qty in q(f"select id, order_id, product_id, quantity from '{small_dir}/order_lines.parquet'").fetchall():
        lines.setdefault(oid, []).append((lid, pid, qty))
    got = {r.order_id: r for r in reports.order_history(spark, small_dir).collect()}
    orders = q(f"select id, email, created_at from '{small_dir}/shop_orders.parquet'").fetchall()
    assert len(got) == len(orders)
    total = 0
    for oid, email, created in orders:
        r = got[oid]
        assert r.email == email and r.timestamp == created.strftime("%Y-%m-%d %H:%M:%S")
        want = [(names.get(pid, (None, None))[0], qty, [cats[c] for c in sorted(per_product.get(pid, ()))])
                for _, pid, qty in sorted(lines.get(oid, []))]
        assert [(e.name, e.quantity, e.categories) for e in r.products] == want
        total += len(r.products)
    assert total == sum(len(v) for v in lines.values())


def test_deliver_queue_document(spark, small_dir):
    doc = json.loads(reports.deliver_queue_json(spark, small_dir).first().report)
    want = q = duckdb.sql(f"select id, email from '{small_dir}/shop_orders.parquet' where status = 'CREATED' order by id").fetchall()
    assert [(o["id"], o["email"]) for o in doc["orders"]] == [tuple(r) for r in want]
    empty = spark.createDataFrame([], "id bigint, price double, status string, contract string, "
                                      "created_at timestamp_ntz, email string")
    assert json.loads(deliver_queue_json(empty).first().report) == {"orders": []}
    assert q is want


def test_history_of_order_without_lines(spark, shop):
    p, c, pc = shop
    orders = spark.createDataFrame([(9, 1.0, "CREATED", "0x9", datetime.datetime(2024, 1, 1, 12), "x@y.com")],
                                   "id bigint, price double, status string, contract string, "
                                   "created_at timestamp_ntz, email string")
    lines = spark.createDataFrame([], "id bigint, order_id bigint, product_id bigint, quantity int")
    (row,) = order_history(p, c, pc, orders, lines).collect()
    assert row.products == [] and row.timestamp == "2024-01-01 12:00:00"
