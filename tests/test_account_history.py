"""Accounts after registrations and deletions that take turns, against a request-by-request replay."""

from __future__ import annotations

import datetime
import random
import re

import duckdb
import pytest

from marketlake.operators.account_history import replay_accounts
from marketlake.plans import accounts as jobs

EMAIL = re.compile(r"[A-Za-z0-9]+([./:;<=>?@\[\\\]^_][A-Za-z0-9]+)*@[A-Za-z0-9-]+(\.[A-Za-z|]{2,})+")
REQUESTS = ("request_id bigint, ts timestamp_ntz, action string, forename string, surname string, email string, "
            "password string, credential string, role string")
ACCOUNTS = "id bigint, email string, credential string, forename string, surname string, role string"


def replay(requests, accounts):
    """requests and accounts as dicts; returns ({request_id: error}, {(id, email, credential, ...)})."""
    held = {a["email"].lower(): a for a in accounts}
    next_id = max((a["id"] for a in accounts), default=0) + 1
    errors = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        email = (r["email"] or "").lower()
        if r["action"] == "delete":
            error = None
            if not any(x in (r["role"] or "") for x in ("owner", "customer", "courier")):
                error = "Missing Authorization Header"
            elif held.pop(email, None) is None:
                error = "Unknown user."
        elif r["action"].startswith("register_"):
            error = next((f"Field {x} is missing." for x in ("forename", "surname", "email", "password") if not r[x]), None)
            if error is None and not EMAIL.fullmatch(r["email"]):
                error = "Invalid email."
            elif error is None and len(r["password"]) < 8:
                error = "Invalid password."
            elif error is None and email in held:
                error = "Email already exists."
            elif error is None:
                held[email] = r | {"id": next_id, "role": r["action"].removeprefix("register_")}
                next_id += 1
        else:
            continue
        errors[r["request_id"]] = error
    return errors, {tuple(a[x] for x in ("id", "email", "credential", "forename", "surname", "role")) for a in held.values()}


def _rows(root, table):
    found = duckdb.sql(f"select * from '{root}/{table}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_accounts_left_match_a_replay(spark, request, which):
    root = request.getfixturevalue(which)
    _, want = replay(_rows(root, "account_requests"), _rows(root, "accounts"))
    got = jobs.accounts_after_requests(spark, root)
    assert got.columns == ["id", "email", "forename", "surname", "role"]
    assert sorted(map(tuple, got.collect())) == sorted((a[0], a[1], *a[3:]) for a in want)


@pytest.mark.parametrize("bucket_width", [7, 1 << 16])
def test_one_email_with_very_many_turns(spark, bucket_width):
    # All people, emails and passwords are made up for the test.
    draw = random.Random(3)
    rows = []
    for k in range(1, 2001):
        email = draw.choice(["ann@example.com", "ANN@example.com", "Ann@Example.com", "bob@example.com", "cy@example.com", None])
        action = draw.choice(["register_customer", "register_courier", "delete", "delete", "login"])
        role = draw.choice(["customer", "courier ", "admin", None])
        password = draw.choice(["long enough", "long enough", "short"])
        rows.append((k, datetime.datetime(2025, 1, 1), action, f"F{k}", "S", email, password, f"c{k}", role))
    stored = [(5, "Bob@example.com", "c", "Bob", "B", "customer"), (2, "dee@example.com", "d", "Dee", "D", "owner")]
    names = [x.split()[0] for x in REQUESTS.split(", ")], [x.split()[0] for x in ACCOUNTS.split(", ")]
    errors, want = replay([dict(zip(names[0], r)) for r in rows], [dict(zip(names[1], r)) for r in stored])
    history = replay_accounts(spark.createDataFrame(rows, REQUESTS), spark.createDataFrame(stored, ACCOUNTS), bucket_width)
    assert {r.request_id: r.error for r in history.verdicts.collect()} == errors
    assert set(map(tuple, history.accounts.collect())) == want
    assert len(set(errors.values())) == 6


def test_empty_log_and_empty_shop(spark):
    stored = spark.createDataFrame([(1, "a@example.com", "c", "A", "A", "owner")], ACCOUNTS)
    assert replay_accounts(spark.createDataFrame([], REQUESTS), stored).accounts.collect() == stored.collect()
    row = (1, datetime.datetime(2025, 1, 1), "register_courier", "F", "S", "x@example.com", "long enough", "c", None)
    left = replay_accounts(spark.createDataFrame([row], REQUESTS), stored.limit(0)).accounts.collect()
    assert [tuple(r) for r in left] == [(1, "x@example.com", "c", "F", "S", "courier")]
