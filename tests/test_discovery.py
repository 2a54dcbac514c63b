"""Approximate counts within their stated error, and graph, pair and late-event jobs against
brute force in plain Python."""

from __future__ import annotations

import collections
import itertools

import duckdb

from marketlake.plans import accounts as account_jobs
from marketlake.plans import audits, reports


def test_approx_distinct_buyers(spark, small_dir):
    exact = dict(duckdb.sql(f"""select l.product_id, count(distinct lower(o.email))
        from '{small_dir}/order_lines.parquet' l join '{small_dir}/shop_orders.parquet' o on o.id = l.order_id
        group by 1""").fetchall())
    got = {r.product_id: r.buyers for r in reports.approx_distinct_buyers_per_product(spark, small_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert all(got[k] == v for k, v in exact.items() if v <= 100)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_daily_callers(spark, small_dir):
    exact = {d: (n, c) for d, n, c in duckdb.sql(f"""select cast(ts as date), count(distinct email), count(*)
        from '{small_dir}/api_calls.parquet' where email is not null group by 1""").fetchall()}
    got = {r.day: (r.callers, r.calls) for r in account_jobs.approx_daily_active_callers(spark, small_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d][0] - n) / n for d, (n, _) in exact.items()]
    assert all(got[d][1] == c for d, (_, c) in exact.items())
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles(spark, small_dir):
    per_month = collections.defaultdict(list)
    for month, price in duckdb.sql(f"select date_trunc('month', created_at)::date, price "
                                   f"from '{small_dir}/shop_orders.parquet'").fetchall():
        per_month[month].append(price)
    got = {r.month: r for r in reports.order_price_quantiles(spark, small_dir).collect()}
    assert set(got) == set(per_month)
    for month, prices in per_month.items():
        prices.sort()
        for q, est in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            exact = next(p for i, p in enumerate(prices) if (i + 1) >= q * len(prices))
            assert abs(est - exact) <= 0.02 * abs(exact)
        assert got[month].orders == len(prices)


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_category_clusters(spark, small_dir):
    cats = [r[0] for r in duckdb.sql(f"select id from '{small_dir}/categories.parquet'").fetchall()]
    links = duckdb.sql(f"select product_id, category_id from '{small_dir}/product_categories.parquet'").fetchall()
    edges = [(("c", c), ("p", p)) for p, c in links if c in set(cats)]
    find = _components(edges, [("c", c) for c in cats])
    groups = collections.defaultdict(list)
    for c in cats:
        groups[find(("c", c))].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.category_id: (r.component, r.size) for r in audits.category_clusters(spark, small_dir).collect()}
    assert got == want


def test_shared_wallet_groups(spark, small_dir):
    pairs = duckdb.sql(f"""select distinct lower(o.email), lower(e.customer) from '{small_dir}/shop_orders.parquet' o
        join '{small_dir}/escrows.parquet' e on lower(o.contract) = lower(e.contract)""").fetchall()
    find = _components([(("e", a), ("w", b)) for a, b in pairs], [])
    groups = collections.defaultdict(lambda: (set(), set()))
    for a, b in pairs:
        groups[find(("e", a))][0].add(a)
        groups[find(("e", a))][1].add(b)
    want = {e: (min(em), len(em), len(w)) for em, w in groups.values() if len(em) >= 2 for e in em}
    got = {r.email: (r.group, r.emails, r.wallets) for r in audits.shared_wallet_groups(spark, small_dir).collect()}
    assert got == want


def test_frequently_bought_together(spark, small_dir):
    held = collections.defaultdict(set)
    for o, p in duckdb.sql(f"select order_id, product_id from '{small_dir}/order_lines.parquet'").fetchall():
        held[o].add(p)
    pair_count, support = collections.Counter(), collections.Counter()
    for products in held.values():
        support.update(products)
        pair_count.update(itertools.combinations(sorted(products), 2))
    want = {k: (v, support[k[0]]) for k, v in pair_count.items() if v >= 3}
    got = {(r.product_a, r.product_b): (r.orders, r.support_a) for r in
           audits.frequently_bought_together(spark, small_dir).collect()}
    assert got == want


def test_frequently_bought_together_with_a_huge_order(spark):
    from marketlake.operators.basket import frequently_bought_together
    rows = [(1, p) for p in range(1, 41)] + [(2, p) for p in range(1, 41)] + [(3, 1), (3, 2), (4, 1), (4, 2)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): r.orders for r in
           frequently_bought_together(lines, min_orders=2, products_per_salt=7).collect()}
    assert len(got) == 40 * 39 // 2 and got[(1, 2)] == 4 and got[(3, 4)] == 2


def test_late_event_report(spark, odd_dir):
    events = duckdb.sql(f"select distinct event_id, order_id, ts from '{odd_dir}/lifecycle_events.parquet' "
                        f"where order_id is not null order by event_id").fetchall()
    latest, want = {}, {}
    for e, o, ts in events:
        if o in latest and ts < latest[o]:
            want[e] = int((latest[o] - ts).total_seconds())
        latest[o] = max(latest.get(o, ts), ts)
    got = {r.event_id: r.behind_seconds for r in audits.late_event_report(spark, odd_dir).collect()}
    assert got == want


def test_running_max_across_buckets(spark):
    from marketlake.operators.events import max_of_earlier
    rows = [(i, "k", (i * 7919) % 101) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id bigint, key string, v bigint")
    got = {r.id: r.m for r in max_of_earlier(df, "key", "id", "v", "m", bucket_width=16).collect()}
    best = None
    for i, _, v in rows:
        assert got[i] == best
        best = v if best is None else max(best, v)
