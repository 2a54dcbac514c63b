"""The accounts after a log in which registrations and deletions of an email take turns.

Once a request is in order by itself, only one thing decides it: whether an account holds its email
when it arrives. After any registration one does, after any deletion none does, whether or not
that request was accepted. So a request depends on the one before it alone, and no email's
requests have to be replayed one by one. The request before is found in two levels (see
:mod:`marketlake.operators.events`), so an email with very many requests isn't one task's work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.checks import first_failure
from marketlake.functions.ids import consecutive_ids
from marketlake.operators.accounts import NO_HEADER, REGISTER_ACTIONS, names_a_role, registration_error, role_of_action
from marketlake.operators.events import BUCKET_WIDTH, max_of_earlier
from marketlake.session import saved

TAKEN, UNKNOWN = "Email already exists.", "Unknown user."


@dataclass(frozen=True)
class AccountHistory:
    """``verdicts`` has each registration and deletion with its message, ``accounts`` who is left."""

    verdicts: DataFrame
    accounts: DataFrame


def replay_accounts(requests: DataFrame, accounts: DataFrame, bucket_width: int = BUCKET_WIDTH) -> AccountHistory:
    """Apply registrations and deletions in request_id order, each to the accounts the earlier ones left.

    Accepted registrations get consecutive ids after the largest stored one, also those deleted later.
    Emails compare ignoring case. Logins change nothing. Passwords are checked and not kept.
    """
    registers = F.col("action").isin(*REGISTER_ACTIONS)
    changes = requests.where(registers | (F.col("action") == "delete"))
    basic = F.when(registers, registration_error()).otherwise(first_failure([(~names_a_role(F.col("role")), NO_HEADER)]))
    # Requests that fail by themselves or name nobody affect no email: each has a key of its own.
    key = F.coalesce(F.when(basic.isNull(), F.concat(F.lit("email "), F.lower("email"))),
                     F.concat(F.lit("request "), F.col("request_id").cast("string")))
    turns = changes.select("request_id", "action", basic.alias("_basic"), key.alias("_key"),
                           F.struct("request_id", registers.alias("registers")).alias("_turn"))
    turns = max_of_earlier(turns, "_key", "request_id", "_turn", "_before", bucket_width)
    stored = accounts.select(F.concat(F.lit("email "), F.lower("email")).alias("_key")).distinct()
    turns = turns.join(stored.withColumn("_stored", F.lit(True)), "_key", "left")
    held = F.coalesce(F.col("_before.registers"), F.col("_stored"), F.lit(False))
    error = F.coalesce(F.col("_basic"), F.when(held & F.col("_turn.registers"), F.lit(TAKEN)),
                       F.when(~held & ~F.col("_turn.registers"), F.lit(UNKNOWN)))
    verdicts = saved(turns.select("request_id", "action", "_key", error.alias("error")), "account-verdicts")

    accepted = verdicts.where(F.col("error").isNull())
    deleted = (accepted.where(F.col("action") == "delete").groupBy("_key").agg(F.max("request_id").alias("_deleted")))
    start = F.coalesce(accounts.select(F.max("id")).scalar(), F.lit(0)) + F.lit(1)
    added = consecutive_ids(accepted.where(F.col("action") != "delete").select("request_id", "_key"), ["request_id"],
                            start, "id")
    added = (added.join(deleted, "_key", "left")
             .where(F.col("_deleted").isNull() | (F.col("request_id") > F.col("_deleted"))).select("request_id", "id"))
    profiles = requests.where(registers).select("request_id", "email", "credential", "forename", "surname",
                                                role_of_action().alias("role"))
    kept = accounts.withColumn("_key", F.concat(F.lit("email "), F.lower("email"))).join(deleted, "_key", "left_anti")
    columns = ["id", "email", "credential", "forename", "surname", "role"]
    left = kept.select(*columns).unionByName(added.join(profiles, "request_id").select(*columns))
    return AccountHistory(verdicts.select("request_id", "action", "error"), left)
