"""A plain-Python, line-by-line version of the catalog upload rules, used to check Spark."""

from __future__ import annotations

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def same_name(name):
    """Equal for names that differ in case and accents only."""
    letters = unicodedata.normalize("NFD", name.casefold())
    return "".join(c for c in letters if not unicodedata.combining(c))


def price_of(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not _NUMBER.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if 0 < v < Decimal(10) ** 14 else None


def upload(lines, products, categories):
    """lines: (file, line_no, line); products: (id, name); categories: (id, name)."""
    parsed = []
    for file, no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        if no == 0 and line.startswith("﻿"):
            line = line[1:]
        fields = line.split(",")
        parsed.append((file, no, fields))
    seen = {same_name(n) for _, n in products}
    errors = {}
    for file, no, fields in parsed:
        name = fields[1] if len(fields) >= 2 else None
        taken = name is not None and same_name(name) in seen
        if name is not None:
            seen.add(same_name(name))
        if len(fields) != 3:
            errors[(file, no)] = f"Incorrect number of values on line {no}."
        elif price_of(fields[2]) is None:
            errors[(file, no)] = f"Incorrect price on line {no}."
        elif taken:
            errors[(file, no)] = f"Product {name} already exists."
        else:
            errors[(file, no)] = None
    files = {}
    for file, no, _ in parsed:
        files.setdefault(file, []).append(no)
    verdicts = {}
    for file, nos in files.items():
        bad = [n for n in sorted(nos) if errors[(file, n)] is not None]
        err = errors[(file, bad[0])] if bad else None
        verdicts[file] = (len(nos), err is None, err, len(nos) if err is None else 0)
    next_pid = max((i for i, _ in products), default=0) + 1
    next_cid = max((i for i, _ in categories), default=0) + 1
    stored_cats = {same_name(n): i for i, n in categories}
    new_products, new_categories, links = [], [], []
    for file, no, fields in parsed:
        if not verdicts[file][1]:
            continue
        pid = next_pid
        next_pid += 1
        new_products.append((pid, file, no, fields[1], float(price_of(fields[2]))))
        for pos, cat in enumerate(fields[0].split("|")):
            key = same_name(cat)
            if key not in stored_cats:
                stored_cats[key] = next_cid
                new_categories.append((next_cid, cat))
                next_cid += 1
            links.append((file, no, pos, pid, stored_cats[key]))
    return errors, verdicts, new_products, new_categories, links
