"""Small hand-built tables with NULLs, ties, repeated keys, window ends and
amounts beyond 64 bits; the expected results are worked out by hand.

The addresses are short made-up labels, not real ledger addresses.
"""

from decimal import Decimal

import pytest

from ledgerlens.plans import activity, blocks as block_plans, contracts, forks, fraud, gas
from ledgerlens.sources import schemas

W = 10000000000000000001  # fits neither a bigint nor exactly a double

TX = [
    (1, "0xa", "0xc1", 100, 21000, 10, 1457395199),
    (2, "0xa", "0xc1", 200, 30000, 20, 1457395200),
    (2, "0xb", None, 500, 50000, 30, 1457395200),
    (3, "0xb", "0xc1", 300, 40000, 10, 1458518399),
    (4, "0xb", "0xc2", 600, 60000, 10, 1458518400),
    (5, "0xa", "0xa", 4, 21000, 10, 1459468799),
    (6, "0xa", "0xa", None, 21000, 10, 1459468800),
    (7, "0xb", "0xd1", 70, 21000, 40, 1469020840),
    (7, "0xa", "0xd1", 30, None, 40, 1469020840),
    (8, "0xa", "0xd2", W, 25000, 50, 1508131331),
    (8, "0xb", "0xb", 7, 21000, 50, 1508131331),
]
CONTRACTS = [
    ("0xc1", True, False, 1, "2016-03-07 23:59:59 UTC"),
    ("0xc2", False, False, 2, "2016-03-08 00:00:00 UTC"),
    ("0xc2", False, False, 3, "2016-03-20 23:59:59 UTC"),
    ("0xc3", False, True, 2, "2016-03-08 00:00:00 UTC"),
    ("0xc4", False, False, 99, "2016-04-01 00:00:00 UTC"),
]
BLOCKS = [
    (1, "0x01", "0xe1", 17000000000, 500, 4000000, 21000, 1457395199, 1),
    (2, "0x02", "0xe2", 18000000000, 900, 4000000, 80000, 1457395200, 2),
    (3, "0x03", "0xe1", 19000000000, 400, 4000000, 40000, 1458518399, 1),
    (4, "0x04", "0xe3", 20000000000, None, 4000000, 60000, 1458518400, 1),
]
SCAMS = [
    ("0xd1", "1", "one.example", None, "ETH", "Phishing", None, "fake wallet, cloned site", None, None, "Active", None, None),
    ("0xd1", "2", "two.example", None, "ETH", "Phishing", None, None, None, None, "Active", None, None),
    ("0xd2", "3", "three.example", None, "ETH", "Scamming", None, None, None, None, "Offline", None, None),
    ("0xd3", "4", "four.example", None, "ETH", "Fake ICO", None, None, None, None, "Offline", None, None),
]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.fixture(scope="module")
def tx(spark):
    rows = [(b, f, t, _dec(v), g, _dec(p), ts) for b, f, t, v, g, p, ts in TX]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


@pytest.fixture(scope="module")
def con(spark):
    return spark.createDataFrame(CONTRACTS, schemas.CONTRACTS)


@pytest.fixture(scope="module")
def blk(spark):
    rows = [(n, h, m, _dec(d), s, gl, gu, t, c) for n, h, m, d, s, gl, gu, t, c in BLOCKS]
    return spark.createDataFrame(rows, schemas.BLOCKS)


@pytest.fixture(scope="module")
def scams(spark):
    return spark.createDataFrame(SCAMS, schemas.SCAMS)


def rows(df):
    return [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_month_edges_are_utc(tx):
    got = sorted(rows(activity.monthly_transaction_count(tx)))
    assert got == [("2016.03", 6), ("2016.04", 1), ("2016.07", 2), ("2017.10", 2)]


def test_mean_skips_nulls_and_all_null_group_is_null(tx):
    got = dict(rows(activity.monthly_average_value(tx)))
    assert got["2016.03"] == pytest.approx(284.0)
    assert got["2016.04"] is None
    assert got["2016.07"] == pytest.approx(50.0)
    assert got["2017.10"] == pytest.approx(5e18)


def test_recipient_totals_are_exact_with_a_null_group(tx):
    got = dict(rows(activity.value_by_recipient(tx)))
    assert got == {"0xa": 4, "0xb": 7, "0xc1": 600, "0xc2": 600, "0xd1": 100, "0xd2": W, None: 500}


def test_top_contracts_keep_repeated_listings_and_break_ties(tx, con):
    got = [(r[0], r[3], r[6]) for r in rows(contracts.top_contracts_by_value(tx, con))]
    assert got == [("0xc1", 1, 600), ("0xc2", 2, 600), ("0xc2", 3, 600)]


def test_distinct_top_contracts_score_idle_zero(tx, con):
    got = rows(contracts.top_distinct_contracts(tx, con))
    assert got == [("0xc1", 600), ("0xc2", 600), ("0xc3", 0), ("0xc4", 0)]


def test_reconcile_shows_the_disagreement(tx, con):
    got = sorted(rows(contracts.reconcile_top_contracts(tx, con)))
    assert got == [("0xc1", 600, 1, 1), ("0xc2", 600, 2, 1), ("0xc3", 0, 0, 1), ("0xc4", 0, 0, 1)]


def test_top_miners_by_size_with_null_total_last(blk):
    assert rows(block_plans.top_miners(blk)) == [("0xe1", 900), ("0xe2", 900), ("0xe3", None)]


def test_scam_gas_counts_repeated_reports_twice(tx, scams):
    got = sorted(rows(fraud.scam_gas_by_category(tx, scams)))
    assert got == [("Phishing", "Active", 42000, 2), ("Scamming", "Offline", 25000, 1)]


def test_scam_value_counts_a_repeated_report_once(tx, scams):
    got = sorted(rows(fraud.scam_value_by_category(tx, scams)))
    assert got == [("Phishing", "Active", 100, 2), ("Scamming", "Offline", W, 1)]


def test_self_transfers_skip_null_values_and_keep_first_month(tx):
    got = rows(fraud.self_transfers(tx))
    assert got == [("0xa", "0xa", 4, 1, "2016.03"), ("0xb", "0xb", 7, 1, "2017.10")]


def test_monthly_gas_takes_the_smallest_recipient(tx):
    got = sorted(rows(gas.monthly_gas(tx)))
    assert got == [("2016.03", "0xa", 222000, pytest.approx(15.0), 90),
                   ("2016.04", "0xa", 21000, pytest.approx(10.0), 10),
                   ("2016.07", "0xd1", 21000, pytest.approx(40.0), 80),
                   ("2017.10", "0xb", 46000, pytest.approx(50.0), 100)]


def test_difficulty_above_int_range_survives(con, blk):
    got = sorted((r[1], r[2], r[3]) for r in rows(gas.contract_block_difficulty(con, blk)))
    assert got == [(1, 1.7e10, "0xc1"), (2, 1.8e10, "0xc2"), (3, 1.9e10, "0xc2")]


def test_contract_gas_drops_idle_contracts(tx, con):
    got = sorted((r[0], r[3], r[5]) for r in rows(gas.contract_gas(tx, con)))
    assert got == [("0xc1", 1, 91000), ("0xc2", 2, 60000), ("0xc2", 3, 60000)]


def test_homestead_window_excludes_both_named_days(tx):
    got = sorted(rows(forks.fork_activity(tx, forks.HOMESTEAD)))
    assert got == [("2016-03-08", 40000.0, 50, 700), ("2016-03-20", 40000.0, 10, 300)]


def test_homestead_top_recipients_rank_the_null_recipient(tx):
    got = rows(forks.fork_top_recipients(tx, forks.HOMESTEAD))
    assert got == [("2016-03-08", None, 500), ("2016-03-20", "0xc1", 300), ("2016-03-08", "0xc1", 200)]


def test_byzantium_sum_is_exact(tx):
    assert rows(forks.fork_activity(tx, forks.BYZANTIUM)) == [("2017-10-16", 23000.0, 100, W + 7)]
    assert rows(forks.fork_top_recipients(tx, forks.BYZANTIUM)) == [
        ("2017-10-16", "0xd2", W), ("2017-10-16", "0xb", 7)]


def test_complexity_trend_counts_idle_and_missing_blocks(tx, con, blk):
    got = sorted(rows(gas.contract_complexity_trend(tx, con, blk)))
    assert got[0][:3] == ("2016.03", 3, 151000)
    assert got[0][3] == pytest.approx(151000 / 3) and got[0][4] == pytest.approx(53e9 / 3)
    assert got[1] == ("2016.04", 1, 0, 0.0, None)


def test_correlation_of_a_constant_column_is_null(tx, con):
    assert rows(gas.contract_value_gas_correlation(tx, con)) == [(2, None)]


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, tx):
    before = sorted(rows(activity.daily_activity(tx)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(rows(activity.daily_activity(tx.repartition(3))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_flows_sum_to_minus_the_value_sent_to_null(tx):
    flows = rows(activity.address_flow_summary(tx))
    assert sum(r[3] for r in flows) == -500
