"""Account rules: the email pattern, registration order, login profile, deletions."""

from __future__ import annotations

import datetime

import pytest

from marketlake.operators.accounts import access_gate, delete_accounts, login_audit, register_accounts

VALID = ["a.b@example.com", "a_b@example.com", "a@b@example.com", "a@example.c|m"]
INVALID = ["a-b@example.com", "a+b@example.com", "a..b@example.com", "a@example.c", "a@mail.ex4mple.com",
           "a@example.com\n", "9" * 250, " a@example.com"]

COLS = ("request_id bigint, ts timestamp_ntz, action string, forename string, surname string, email string, "
        "password string, credential string, role string")


def _requests(spark, rows):
    # Request rows and credentials below are made up for the test.
    t = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i + 1, t, *r) for i, r in enumerate(rows)], COLS)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(
        [(1, "owner@shop.test", "h0", "Shop", "Owner", "owner"),
         (2, "ann@example.com", "h1", "Ann", "Lee", "customer")],
        "id bigint, email string, credential string, forename string, surname string, role string")


def test_email_pattern(spark, accounts):
    rows = [("register_customer", "F", "S", e, "longenough", "h", None) for e in VALID + INVALID]
    got = {r.email: r.error for r in register_accounts(_requests(spark, rows), accounts).verdicts.collect()}
    assert all(got[e] is None for e in VALID)
    assert all(got[e] == "Invalid email." for e in INVALID)


def test_registration_order(spark, accounts):
    rows = [("register_customer", "", "", "", "", None, None),
            ("register_courier", "F", "S", "bad", "short", "h", None),
            ("register_customer", "F", "S", "ANN@example.com", "1234567", "h", None),
            ("register_customer", "F", "S", "cy@example.com", "12345678", "h", None),
            ("register_courier", "F", "S", "CY@example.com", "12345678", "h", None),
            ("register_customer", "F", "S", "ann@EXAMPLE.com", "12345678", "h", None)]
    reg = register_accounts(_requests(spark, rows), accounts)
    got = {r.request_id: (r.role, r.error) for r in reg.verdicts.collect()}
    assert got == {1: ("customer", "Field forename is missing."), 2: ("courier", "Invalid email."),
                   3: ("customer", "Invalid password."), 4: ("customer", None),
                   5: ("courier", "Email already exists."), 6: ("customer", "Email already exists.")}
    (new,) = reg.new_accounts.collect()
    assert (new.id, new.email, new.role) == (3, "cy@example.com", "customer")
    assert "password" not in reg.new_accounts.columns


def test_login_and_delete(spark, accounts):
    rows = [("login", None, None, "ANN@example.com", None, "h1", None),
            ("login", None, None, "ann@example.com", None, "wrong", None),
            ("login", None, None, "nobody@example.com", None, "h1", None),
            ("login", None, None, "", None, "h1", None),
            ("delete", None, None, "ann@example.com", None, None, "customer"),
            ("delete", None, None, "Ann@example.com", None, None, "customer"),
            ("delete", None, None, "owner@shop.test", None, None, "admin"),
            ("delete", None, None, "owner@shop.test", None, None, None)]
    req = _requests(spark, rows)
    logins = {r.request_id: r for r in login_audit(req, accounts).collect()}
    assert logins[1].error is None and logins[1].forename == "Ann" and logins[1].account_email == "ann@example.com"
    assert logins[2].error == logins[3].error == "Invalid credentials." and logins[2].forename is None
    assert logins[4].error == "Field email is missing."
    deletion = delete_accounts(req, accounts)
    got = {r.request_id: (r.error, r.account_id) for r in deletion.verdicts.collect()}
    assert got == {5: (None, 2), 6: ("Unknown user.", None), 7: ("Missing Authorization Header", None),
                   8: ("Missing Authorization Header", None)}
    assert [r.id for r in deletion.remaining.collect()] == [1]


def test_access_gate(spark):
    calls = spark.createDataFrame(
        [(1, "/update", "owner"), (2, "/update", "courier"), (3, "/search", None), (4, "/login", None),
         (5, "/delete", "xcourierx"), (6, "/delete", "admin"), (7, "/pick_up_order", "courier "),
         (8, "/product_statistics", "Owner")], "call_id bigint, route string, role string")
    got = {r.call_id: r.error for r in access_gate(calls).collect()}
    denied = "Missing Authorization Header"
    assert got == {1: None, 2: denied, 3: denied, 4: None, 5: None, 6: denied, 7: denied, 8: denied}
