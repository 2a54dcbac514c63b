"""A plain-Python, event-by-event replay of the lifecycle rules, used to check the Spark jobs."""

from __future__ import annotations

import re

_ADDRESS = re.compile(r"(?:0x)?[0-9a-fA-F]{40}")
_ORDER_ID = re.compile(r"\+?[0-9]+")


def _keys(status):
    if status is None or status == "missing_keys":
        return "Missing keys."
    if status == "missing_passphrase":
        return "Missing passphrase."
    if status != "ok":
        return "Invalid credentials."
    return None


def replay(events, orders, escrows):
    """events: dicts with event_id, order_id, action, address, credential_status, balance.
    orders: dicts of shop_orders rows; escrows: dicts of escrow rows.
    Returns ({event_id: error}, {order_id: state dict})."""
    by_contract = {}
    for e in escrows:
        by_contract.setdefault(e["contract"].lower(), e)
    state = {}
    for o in orders:
        esc = by_contract.get(o["contract"].lower())
        if esc is None:
            continue
        state[o["id"]] = dict(status=o["status"], price=o["price"], customer=esc["customer"],
                              courier=esc["courier"], paid=esc["is_paid"], picked=esc["is_picked"],
                              delivered=esc["is_delivered"], amount=esc["order_amount"],
                              store=esc["store_amount"], courier_amount=esc["courier_amount"])
    verdicts = {}
    seen = set()
    for ev in sorted(events, key=lambda r: r["event_id"]):
        if ev["event_id"] in seen:
            continue
        seen.add(ev["event_id"])
        raw = ev["order_id"]
        if raw is None:
            verdicts[ev["event_id"]] = "Missing order id."
            continue
        text = raw.strip()
        key = int(text) if _ORDER_ID.fullmatch(text) else None
        if key is None or key <= 0 or key not in state:
            verdicts[ev["event_id"]] = "Invalid order id."
            continue
        s = state[key]
        action, address = ev["action"], ev["address"]
        err = None
        if action == "pay":
            err = _keys(ev["credential_status"])
            if err is None and (ev["balance"] is None or float(ev["balance"]) < s["price"]):
                err = "Insufficient funds."
            if err is None and s["paid"]:
                err = "Transfer already complete."
            if err is None:
                s["paid"] = True
                s["store"] = (s["amount"] * 80) // 100
                s["courier_amount"] = (s["amount"] * 20) // 100
        elif action == "pickup":
            if s["status"] != "CREATED":
                err = "Invalid order id."
            elif address is None or address == "":
                err = "Missing address."
            elif not _ADDRESS.fullmatch(address):
                err = "Invalid address."
            elif not s["paid"]:
                err = "Transfer not complete."
            else:
                s["status"] = "PENDING"
                s["picked"] = True
                s["courier"] = "0x" + address[-40:].lower()
        elif action == "deliver":
            if s["status"] != "PENDING":
                err = "Invalid order id."
            else:
                err = _keys(ev["credential_status"])
                if err is None and (address is None or address.lower() != s["customer"].lower()):
                    err = "Invalid customer account."
                if err is None and not s["paid"]:
                    err = "Transfer not complete."
                if err is None and not s["picked"]:
                    err = "Delivery not complete."
                if err is None:
                    s["status"] = "COMPLETE"
                    s["delivered"] = True
        else:
            err = "Invalid order id."
        verdicts[ev["event_id"]] = err
    return verdicts, state
