"""Each job that writes new tables writes what its verdicts say, and nothing else."""

from __future__ import annotations

import glob
import json

from marketlake.plans import accounts, commits, lifecycle
from marketlake.sources.tables import read_table


def _same(one, other):
    one = one.select(*other.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_lifecycle_merges_the_state(spark, tiny_dir, scratch):
    commits.commit_lifecycle(spark, tiny_dir, scratch)
    orders, escrows = read_table(spark, scratch, "shop_orders"), read_table(spark, scratch, "escrows")
    assert orders.count() == read_table(spark, tiny_dir, "shop_orders").count()
    merged = orders.selectExpr("id AS order_id", "status", "lower(contract) AS c").join(escrows.selectExpr(
        "lower(contract) AS c", "is_paid", "is_picked", "is_delivered", "courier", "store_amount", "courier_amount"), "c")
    assert _same(merged.drop("c"), lifecycle.order_state_after_events(spark, tiny_dir).select(*merged.drop("c").columns))


def test_accounts_are_added_deleted_and_replayed(spark, tiny_dir, scratch):
    stored = read_table(spark, tiny_dir, "accounts")
    commits.commit_account_registration(spark, tiny_dir, f"{scratch}/added")
    added = read_table(spark, f"{scratch}/added", "accounts").exceptAll(stored)
    accepted = accounts.account_registration(spark, tiny_dir).where("error IS NULL").select("email", "role")
    assert _same(added.select("email", "role"), accepted) and added.where("credential IS NULL").isEmpty()
    commits.commit_account_deletion(spark, tiny_dir, f"{scratch}/left")
    gone = stored.exceptAll(read_table(spark, f"{scratch}/left", "accounts")).selectExpr("id AS account_id")
    assert _same(gone, accounts.account_deletion(spark, tiny_dir).where("error IS NULL").select("account_id"))
    commits.commit_account_requests(spark, tiny_dir, f"{scratch}/replayed")
    replayed = read_table(spark, f"{scratch}/replayed", "accounts")
    assert _same(replayed.drop("credential"), accounts.accounts_after_requests(spark, tiny_dir))
