"""Scam money shares against exact fractions on small graphs."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.taint import scam_money_share

TX = "from_address string, to_address string, value string"


def address(i):
    return f"0x{i:040x}"


def exact_shares(rows, flagged):
    """Shares by elimination in fractions, solved only where scam money arrives."""
    paid = {}
    for src, dst, value in rows:
        if src and dst and src != dst and value:
            paid.setdefault(dst, {}).setdefault(src, 0)
            paid[dst][src] += value
    reached, more = set(flagged), True
    while more:
        new = {d for d, payers in paid.items() if d not in reached and reached & set(payers)}
        reached |= new
        more = bool(new)
    open_ = sorted(reached - set(flagged))
    lines = []
    for d in open_:
        total = sum(paid[d].values())
        line = [Fraction(-paid[d].get(s, 0), total) for s in open_]
        line[open_.index(d)] += 1
        lines.append(line + [Fraction(sum(v for s, v in paid[d].items() if s in flagged), total)])
    for i in range(len(lines)):
        pivot = next(j for j in range(i, len(lines)) if lines[j][i])
        lines[i], lines[pivot] = lines[pivot], lines[i]
        lines[i] = [x / lines[i][i] for x in lines[i]]
        for j in range(len(lines)):
            if j != i and lines[j][i]:
                lines[j] = [a - lines[j][i] * b for a, b in zip(lines[j], lines[i])]
    shares = dict(zip(open_, (float(line[-1]) for line in lines))) | dict.fromkeys(flagged, 1.0)
    names = {a for s, d, _ in rows for a in (s, d) if a}
    return {a: (sum(paid.get(a, {}).values()), shares.get(a, 0.0)) for a in names}


def random_payments(seed):
    chance = random.Random(seed)
    rows = [(address(chance.randrange(12)), address(chance.randrange(12)), chance.choice([0, 1, 10, 10**20])) for _ in range(25)]
    return rows + [(address(1), None, 5), (None, address(2), 5), (address(3), address(4), None)] + rows[:3]


CASES = {
    "two that pass nearly everything back and forth": [(address(0), address(1), 1), (address(9), address(1), 2), (address(1), address(2), 10**6), (address(2), address(1), 10**6)],
    "a circle without scam money": [(address(1), address(2), 5), (address(2), address(1), 5), (address(0), address(3), 5)],
    "a long chain": [(address(i), address(i + 1), 7) for i in range(12)] + [(address(20), address(i), 1) for i in range(1, 13)],
    "no scam address pays": [(address(1), address(2), 5)],
    "nothing at all": [],
    **{f"random {i}": random_payments(i) for i in range(3)},
}


@pytest.mark.parametrize("case", CASES)
def test_shares_equal_exact_ones(spark, case):
    rows, flagged = CASES[case], address(0)
    names = [f" {flagged.upper().replace('X', 'x')} ", "not an address"]
    scams = spark.createDataFrame([(n, "1", "Phishing", "Active") for n in names], "index string, id string, category string, status string")
    payments = [(s, d, None if v is None else str(v)) for s, d, v in rows]
    tx = spark.createDataFrame(payments, TX).withColumn("value", F.col("value").cast("decimal(38,0)"))
    found = {r.address: (int(r.received), r.share) for r in scam_money_share(tx, scams).collect()}
    expected = exact_shares(rows, {flagged} & {a for r in rows for a in r[:2]})
    assert set(found) == set(expected)
    for a, (received, share) in expected.items():
        assert found[a][0] == received
        assert abs(found[a][1] - share) < 1e-4, (a, found[a], share)
