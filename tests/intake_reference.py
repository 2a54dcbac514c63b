"""A plain-Python, request-by-request version of the order intake rules, used to check Spark."""

from __future__ import annotations

import decimal
import json
import math
import re

_ADDRESS = re.compile(r"(?:0x)?[0-9a-fA-F]{40}")
_DIGITS = re.compile(r"0*[1-9][0-9]*")


def _item_error(item, i, prices):
    if not isinstance(item, dict) or "id" not in item:
        return f"Product id is missing for request number {i}.", None, None
    if "quantity" not in item:
        return f"Product quantity is missing for request number {i}.", None, None
    pid, qty = item["id"], item["quantity"]
    if isinstance(pid, bool) or not ((isinstance(pid, int) and pid > 0)
                                     or (isinstance(pid, str) and _DIGITS.fullmatch(pid))):
        return f"Invalid product id for request number {i}.", None, None
    if (isinstance(qty, bool) or not isinstance(qty, (int, float)) or not math.isfinite(qty)
            or qty != math.floor(qty) or qty <= 0 or qty > 2_147_483_647):
        return f"Invalid product quantity for request number {i}.", None, None
    pid = int(pid)
    if pid not in prices:
        return f"Invalid product for request number {i}.", None, None
    return None, pid, int(qty)


def judge(requests: dict[int, tuple], prices: dict[int, float], next_order_id: int):
    """requests: request_id -> (requests_text, address). Returns request_id -> (error, price,
    order_amount, order_id) and the created lines as (order_id, line_no, product_id, quantity)."""
    out, lines = {}, []
    for rid in sorted(requests):
        text, address = requests[rid]
        try:
            items = json.loads(text) if text is not None else None
        except ValueError:
            items = None
        error, total, created = None, decimal.Decimal(0), []
        if not isinstance(items, list) or not items:
            error = "Field requests is missing."
        else:
            for i, item in enumerate(items):
                err, pid, qty = _item_error(item, i, prices)
                if err:
                    error = err
                    break
                total += decimal.Decimal(str(prices[pid])) * qty
                created.append((i, pid, qty))
        if error is None and (address is None or address == ""):
            error = "Field address is missing."
        if error is None and not _ADDRESS.fullmatch(address):
            error = "Invalid address."
        if error is None:
            out[rid] = (None, float(total), int(total), next_order_id)
            lines.extend((next_order_id, i, pid, qty) for i, pid, qty in created)
            next_order_id += 1
        else:
            out[rid] = (error, None, None, None)
    return out, lines
