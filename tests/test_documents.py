"""The served JSON documents hold what the searches and order views return."""

from __future__ import annotations

import glob
import json

import pytest

from marketlake.plans import reports
from marketlake.plans.commits import write_search_document


def _document(folder):
    text = "".join(open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{folder}/part-*")))
    return json.loads(text)


@pytest.mark.parametrize("terms", [("", ""), ("a", "e"), ("no such product", "")])
def test_search_document_is_one_valid_document(spark, small_dir, scratch, terms):
    products = sorted(reports.product_search(spark, small_dir, *terms).collect(), key=lambda r: r.id)
    categories = sorted(reports.category_search(spark, small_dir, *terms).collect(), key=lambda r: r.id)
    want = {"categories": [r.name for r in categories],
            "products": [{"categories": r.categories, "id": r.id, "name": r.name, "price": r.price} for r in products]}
    write_search_document(spark, small_dir, f"{scratch}/answer", *terms)
    assert _document(f"{scratch}/answer") == want
    elements = reports.search_document(spark, small_dir, *terms).collect()
    for section in want:
        own = sorted((r.id, r.element) for r in elements if r.section == section)
        assert [json.loads(text) for _, text in own] == want[section]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_buyer_gets_their_orders(spark, request, which, monkeypatch):
    monkeypatch.setattr("marketlake.operators.documents.CHUNK_WIDTH", 100)
    root = request.getfixturevalue(which)
    want = {}
    for r in sorted(reports.order_history(spark, root).collect(), key=lambda r: r.order_id):
        items = [{"categories": p.categories, "name": p.name, "price": p.price, "quantity": p.quantity} for p in r.products]
        order = {"products": items, "price": r.price, "status": r.status, "timestamp": r.timestamp}
        want.setdefault(r.email.lower(), []).append(order)
    got = reports.order_status_documents(spark, root).collect()
    assert len(got) == len(want)
    assert {r.email: json.loads(r.report) for r in got} == {email: {"orders": orders} for email, orders in want.items()}
