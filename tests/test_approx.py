"""Approximate results against exact counts computed with DuckDB."""

import math

from ledgerlens.plans import activity, contracts
from ledgerlens.sources.tables import load_contracts, load_transactions
from tests.conftest import tables_dir


def test_monthly_distinct_estimates_within_five_percent(spark, duck):
    got = {r.month: r for r in activity.approx_monthly_active_addresses(
        load_transactions(spark, tables_dir("sf0.01"))).collect()}
    exact = duck.execute("""
        SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
               count(DISTINCT from_address), count(DISTINCT to_address)
        FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, s, r in exact:
        assert abs(got[month].senders_est - s) <= 0.05 * s
        assert abs(got[month].recipients_est - r) <= 0.05 * r


def test_daily_quantiles_within_rank_tolerance(spark, duck):
    got = {r.day: r for r in activity.approx_daily_gas_price_quantiles(
        load_transactions(spark, tables_dir("sf0.01"))).collect()}
    per_day = {}
    for day, price in duck.execute("""
        SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d'), CAST(gas_price AS DOUBLE)
        FROM eth_transactions WHERE block_timestamp IS NOT NULL AND gas_price IS NOT NULL""").fetchall():
        per_day.setdefault(day, []).append(price)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_recipients_meet_their_bounds(spark, duck):
    got = {r.to_address: r for r in activity.approx_heavy_recipients(
        load_transactions(spark, tables_dir("sf0.01"))).collect()}
    n = duck.execute("SELECT count(*) FROM eth_transactions").fetchall()[0][0]
    exact = dict(duck.execute("""SELECT to_address, count(*) FROM eth_transactions
                                 WHERE to_address IS NOT NULL GROUP BY 1""").fetchall())
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
    for a, r in got.items():
        assert exact[a] >= 0.005 * n
        assert abs(r.est_count - exact[a]) <= 0.001 * n
        assert abs(r.share_est - r.est_count / n) < 1e-12


def test_contract_callers_within_tolerance(spark, duck):
    d = tables_dir("sf0.01")
    got = {r.address: r.callers_est for r in contracts.approx_distinct_contract_callers(
        load_transactions(spark, d), load_contracts(spark, d)).collect()}
    exact = dict(duck.execute("""
        SELECT to_address, count(DISTINCT from_address) FROM eth_transactions
        WHERE to_address IN (SELECT address FROM eth_contracts) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for a, c in exact.items():
        assert abs(got[a] - c) <= max(0.05 * c, 2)
