"""Holding times and funding chains against plain step-by-step versions."""

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerlens.operators import joins
from ledgerlens.plans.holdings import holdings_concentration_by_month, money_holding_time
from ledgerlens.plans.origins import address_funding_origins
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import load_transactions
from tests.conftest import tables_dir


def transfers(spark, rows):
    """Transfers of (from, to, value, time), each in a block of its own."""
    return spark.createDataFrame([(i, a, b, None if v is None else Decimal(v), 0, 0, t) for i, (a, b, v, t) in enumerate(rows)],
                                 "block_number long, from_address string, to_address string, value decimal(38,0), "
                                 "gas long, gas_price long, block_timestamp long").select(
        *[f.name for f in schemas.TRANSACTIONS.fields])


def held_by_queues(rows):
    """Receipts of every address in a queue, paid out from its front."""
    moments = defaultdict(lambda: [[], []])
    for sender, recipient, value, at in rows:
        if value and value > 0 and at is not None and sender != recipient:
            moments[at][0].append((recipient, int(value)))
            moments[at][1].append((sender, int(value)))
    queues, received, spent, held = defaultdict(deque), defaultdict(int), defaultdict(int), defaultdict(int)
    for at in sorted(moments):
        for address, value in moments[at][0]:
            queues[address].append([at, value])
            received[address] += value
        for address, value in moments[at][1]:
            queue = queues[address]
            while value and queue:
                part = min(value, queue[0][1])
                held[address] += part * (at - queue[0][0])
                spent[address] += part
                value -= part
                queue[0][1] -= part
                if not queue[0][1]:
                    queue.popleft()
    return {a: (received[a], spent[a], held[a] / spent[a] if spent[a] else None) for a in received if a is not None}


def assert_held(result, expected):
    got = {r["address"]: (int(r["received"]), int(r["spent"]), r["mean_seconds"]) for r in result.collect()}
    assert got.keys() == expected.keys()
    for address, (received, spent, mean) in expected.items():
        assert got[address][:2] == (received, spent), address
        assert got[address][2] == (None if mean is None else pytest.approx(mean, rel=1e-9, abs=1e-9)), address


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holding_time_of_the_tables(spark, scale):
    tx = load_transactions(spark, tables_dir(scale))
    once = tx.distinct().select("from_address", "to_address", "value", "block_timestamp").collect()
    assert_held(money_holding_time(tx), held_by_queues([tuple(r) for r in once]))


def test_holding_time_with_payments_above_receipts(spark):
    draw = random.Random(5)
    names = ["a", "b", "c", "d", None]
    rows = [(draw.choice(names[:4]), draw.choice(names), draw.choice([0, 1, 5, 40, None]), draw.randrange(0, 400_000, 9_000))
            for _ in range(600)]
    assert_held(money_holding_time(transfers(spark, rows)), held_by_queues(rows))


def test_no_transfers_no_holdings(spark):
    empty = transfers(spark, [("a", "b", 1, 1)]).where("false")
    for plan in (holdings_concentration_by_month, money_holding_time, address_funding_origins):
        assert plan(empty).collect() == []


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 5])
def test_long_funding_chain_with_a_hub(spark, monkeypatch, broadcast_rows):
    """A chain of 40 payments whose end funds 200 addresses; then money comes
    back to the start."""
    monkeypatch.setattr(joins.left_lookup, "__defaults__", (broadcast_rows,))
    chain = [(f"n{i:02}", f"n{i + 1:02}", 1, 100 + i) for i in range(40)]
    fan = [("n40", f"x{i:03}", 1, 500) for i in range(200)]
    found = {r["address"]: (r["origin"], r["steps"]) for r in
             address_funding_origins(transfers(spark, [*chain, *fan, ("x000", "n00", 1, 900)])).collect()}
    assert found["n40"] == ("n00", 40)
    assert {found[f"x{i:03}"] for i in range(200)} == {("n00", 41)}
    assert found["n00"] == ("n00", 42)


def test_holding_time_shuffles_each_side_of_a_transfer_once(spark):
    """The moments of an address are laid out once, for the sums of days and
    for the days that these leave open."""
    plan = money_holding_time(load_transactions(spark, tables_dir("sf0.01")))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    assert "ReusedExchange" in text
    assert text.count("Generate explode(array(") == 1
