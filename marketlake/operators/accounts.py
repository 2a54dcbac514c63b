"""Accounts: registrations, login audit, deletions and the per-route role check.

Emails compare ignoring case. Wherever "the first request wins" (a registration taking an email,
a deletion removing an account), the winner is found with a grouped ``min(request_id)`` joined
back to the requests, not a per-email window, so an email that appears on a large share of
requests is combined map-side instead of being sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.checks import first_failure, is_blank, is_valid_email
from marketlake.functions.ids import consecutive_ids
from marketlake.functions.joins import left_join_nonnull

REGISTER_ACTIONS = {"register_customer": "customer", "register_courier": "courier"}
ROLES = ("owner", "customer", "courier")
MIN_PASSWORD = 8
NO_HEADER = "Missing Authorization Header"

# Which role each route admits. Routes with an exact role admit only that role, compared as
# stored; /delete admits any role naming one of the three roles; other routes admit every call.
ROUTE_ROLES = {
    "/update": "owner", "/product_statistics": "owner", "/category_statistics": "owner",
    "/search": "customer", "/order": "customer", "/status": "customer", "/pay": "customer",
    "/delivered": "customer",
    "/orders_to_deliver": "courier", "/pick_up_order": "courier",
}
ANY_ROLE_ROUTES = ("/delete",)


def names_a_role(role: Column) -> Column:
    return F.coalesce(role.contains("owner") | role.contains("customer") | role.contains("courier"),
                      F.lit(False))


def _first_per_email(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("_email").agg(F.min("request_id").alias("_first"))


@dataclass(frozen=True)
class Registration:
    verdicts: DataFrame
    new_accounts: DataFrame


def role_of_action() -> Column:
    """The role of the account that a registration asks for."""
    return F.when(F.col("action") == "register_customer", F.lit("customer")).otherwise(F.lit("courier"))


def registration_error() -> Column:
    """What is wrong with a registration by itself, whoever is registered already."""
    email = F.col("email")
    return first_failure([
        (is_blank(F.col("forename")), "Field forename is missing."),
        (is_blank(F.col("surname")), "Field surname is missing."),
        (is_blank(email), "Field email is missing."),
        (is_blank(F.col("password")), "Field password is missing."),
        (~is_valid_email(email), "Invalid email."),
        (F.length("password") < MIN_PASSWORD, "Invalid password."),
    ])


def register_accounts(requests: DataFrame, accounts: DataFrame) -> Registration:
    """Judge registration requests in request_id order and build the accepted accounts."""
    regs = requests.where(F.col("action").isin(*REGISTER_ACTIONS))
    staged = regs.select("request_id", "forename", "surname", "email", "credential", role_of_action().alias("role"),
                         registration_error().alias("_basic"), F.lower("email").alias("_email"))
    stored = accounts.select(F.lower("email").alias("_email")).distinct().withColumn("_stored", F.lit(True))
    first = _first_per_email(staged.where(F.col("_basic").isNull()))
    j = left_join_nonnull(left_join_nonnull(staged, stored, "_email"), first, "_email")
    taken = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("request_id") != F.col("_first"))
    error = F.coalesce(F.col("_basic"), F.when(taken, F.lit("Email already exists.")))
    judged = j.select("request_id", "email", "role", error.alias("error"), "forename", "surname",
                      "credential")
    start = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)
    new = consecutive_ids(judged.where(F.col("error").isNull()), ["request_id"], start, "id").select(
        "id", "email", "credential", "forename", "surname", "role")
    return Registration(judged.select("request_id", "email", "role", "error"), new)


def login_audit(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classify login attempts; on success attach the matched account's profile."""
    logins = requests.where(F.col("action") == "login")
    email, cred = F.col("email"), F.col("credential")
    basic = first_failure([
        (is_blank(email), "Field email is missing."),
        (is_blank(cred), "Field password is missing."),
        (~is_valid_email(email), "Invalid email."),
    ])
    # Email (ignoring case) and credential must both match; one struct key, null when either is.
    match = F.when(F.col("email").isNotNull() & F.col("credential").isNotNull(),
                   F.struct(F.lower("email").alias("e"), F.col("credential").alias("c")))
    staged = logins.select("request_id", match.alias("_match"), basic.alias("_basic"))
    acc = accounts.select(match.alias("_match"), F.col("email").alias("account_email"), "forename", "surname",
                          "role")
    j = left_join_nonnull(staged, acc, "_match")
    error = F.coalesce(F.col("_basic"),
                       F.when(F.col("account_email").isNull(), F.lit("Invalid credentials.")))
    ok = error.isNull()
    return j.select("request_id", error.alias("error"),
                    *[F.when(ok, F.col(c)).alias(c) for c in ("account_email", "forename", "surname", "role")])


@dataclass(frozen=True)
class Deletion:
    verdicts: DataFrame
    remaining: DataFrame


def delete_accounts(requests: DataFrame, accounts: DataFrame) -> Deletion:
    """Apply deletions in request_id order; orders are not touched."""
    dels = requests.where(F.col("action") == "delete").select(
        "request_id", "role", F.lower("email").alias("_email"))
    acc = accounts.select(F.lower("email").alias("_email"), F.col("id").alias("_account"))
    authorized = ~names_a_role(F.col("role"))
    staged = left_join_nonnull(dels.withColumn("_auth_error", F.when(authorized, F.lit(NO_HEADER))), acc, "_email")
    first = _first_per_email(staged.where(F.col("_auth_error").isNull() & F.col("_account").isNotNull()))
    j = left_join_nonnull(staged, first, "_email")
    removes = F.col("request_id") == F.col("_first")
    error = F.coalesce(F.col("_auth_error"), F.when(~F.coalesce(removes, F.lit(False)), F.lit("Unknown user.")))
    verdicts = j.select("request_id", error.alias("error"),
                        F.when(error.isNull(), F.col("_account")).alias("account_id"))
    removed = verdicts.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("id"))
    return Deletion(verdicts, accounts.join(removed, "id", "left_anti"))


def route_admits(route: Column, role: Column) -> Column:
    """Whether the role check of ``route`` admits ``role`` (null role fails every ruled route)."""
    rule = None
    for path, needed in ROUTE_ROLES.items():
        cond = F.coalesce(role == F.lit(needed), F.lit(False))
        rule = F.when(route == path, cond) if rule is None else rule.when(route == path, cond)
    for path in ANY_ROLE_ROUTES:
        rule = rule.when(route == path, names_a_role(role))
    return rule.otherwise(F.lit(True))


def access_gate(calls: DataFrame) -> DataFrame:
    """Every API call with ``error`` set when its route's role check fails."""
    return calls.select("call_id", "route", "role",
                        F.when(~route_admits(F.col("route"), F.col("role")), F.lit(NO_HEADER))
                        .alias("error"))


def login_failure_bursts(audit: DataFrame, requests: DataFrame, min_failures: int = 2) -> DataFrame:
    """Emails (lower-cased, as sent) with at least ``min_failures`` wrong-credential logins a day."""
    failed = (audit.where(F.col("error") == "Invalid credentials.").select("request_id")
              .join(requests.select("request_id", "email", "ts"), "request_id"))
    return (failed.groupBy(F.lower("email").alias("email"), F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("failures") >= min_failures))


# Reference SQL, over the logs and stored tables as views under their own names. The email rule
# is the same full-match pattern as EMAIL_PATTERN without the Java-only anchors.

_EMAIL_SQL = (r"[A-Za-z0-9]+([./:;<=>?@\[\\\]^_][A-Za-z0-9]+)*@[A-Za-z0-9-]+(\.[A-Za-z|]{2,})+")

ACCESS_GATE_SQL = """
SELECT call_id, route, role,
  CASE WHEN CASE
    WHEN route IN ('/update', '/product_statistics', '/category_statistics') THEN COALESCE(role = 'owner', FALSE)
    WHEN route IN ('/search', '/order', '/status', '/pay', '/delivered') THEN COALESCE(role = 'customer', FALSE)
    WHEN route IN ('/orders_to_deliver', '/pick_up_order') THEN COALESCE(role = 'courier', FALSE)
    WHEN route = '/delete' THEN COALESCE(contains(role, 'owner') OR contains(role, 'customer')
                                         OR contains(role, 'courier'), FALSE)
    ELSE TRUE END THEN NULL ELSE 'Missing Authorization Header' END AS error
FROM api_calls
"""

LOGIN_AUDIT_SQL = f"""
WITH logins AS (SELECT * FROM account_requests WHERE action = 'login'),
judged AS (
  SELECT r.request_id,
    CASE WHEN r.email IS NULL OR r.email = '' THEN 'Field email is missing.'
         WHEN r.credential IS NULL OR r.credential = '' THEN 'Field password is missing.'
         WHEN NOT regexp_full_match(r.email, '{_EMAIL_SQL}') THEN 'Invalid email.'
         WHEN a.email IS NULL THEN 'Invalid credentials.' END AS error,
    a.email AS account_email, a.forename, a.surname, a.role
  FROM logins r LEFT JOIN accounts a ON lower(a.email) = lower(r.email) AND a.credential = r.credential)
SELECT request_id, error,
       CASE WHEN error IS NULL THEN account_email END AS account_email,
       CASE WHEN error IS NULL THEN forename END AS forename,
       CASE WHEN error IS NULL THEN surname END AS surname,
       CASE WHEN error IS NULL THEN role END AS role
FROM judged
"""

ACCOUNT_REGISTRATION_SQL = f"""
WITH regs AS (
  SELECT request_id, email, CASE WHEN action = 'register_customer' THEN 'customer' ELSE 'courier' END AS role,
    CASE WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
         WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
         WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
         WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
         WHEN NOT regexp_full_match(email, '{_EMAIL_SQL}') THEN 'Invalid email.'
         WHEN length(password) < 8 THEN 'Invalid password.' END AS basic
  FROM account_requests WHERE action IN ('register_customer', 'register_courier')),
firsts AS (SELECT lower(email) AS e, MIN(request_id) AS first_id FROM regs WHERE basic IS NULL GROUP BY 1)
SELECT r.request_id, r.email, r.role,
  COALESCE(r.basic, CASE WHEN EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = lower(r.email))
                           OR r.request_id <> f.first_id THEN 'Email already exists.' END) AS error
FROM regs r LEFT JOIN firsts f ON f.e = lower(r.email)
"""

ACCOUNT_DELETION_SQL = """
WITH dels AS (
  SELECT r.request_id, lower(r.email) AS e, a.id AS account,
    CASE WHEN NOT COALESCE(contains(r.role, 'owner') OR contains(r.role, 'customer')
                           OR contains(r.role, 'courier'), FALSE)
         THEN 'Missing Authorization Header' END AS auth
  FROM account_requests r LEFT JOIN accounts a ON lower(a.email) = lower(r.email)
  WHERE r.action = 'delete'),
firsts AS (SELECT e, MIN(request_id) AS first_id FROM dels WHERE auth IS NULL AND account IS NOT NULL GROUP BY e)
SELECT d.request_id,
  COALESCE(d.auth, CASE WHEN d.request_id = f.first_id THEN NULL ELSE 'Unknown user.' END) AS error,
  CASE WHEN d.auth IS NULL AND d.request_id = f.first_id THEN d.account END AS account_id
FROM dels d LEFT JOIN firsts f ON f.e = d.e
"""
