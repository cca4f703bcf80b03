"""Learned views: held-out accuracy of the scam scorer, shape of the
clusters, and the forecast on a series the test builds."""

from decimal import Decimal

import pytest

from ledgerlens.plans import models
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import load_blocks, load_scams, load_transactions
from tests.conftest import tables_dir


def _auc(pairs):
    pos = [s for label, s in pairs if label == 1]
    neg = [s for label, s in pairs if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scam_scores_separate_held_out_addresses(spark, scale):
    d = tables_dir(scale)
    rows = models.scam_address_classifier(load_transactions(spark, d), load_scams(spark, d)).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    held = [(r.label, r.score) for r in rows if r.held_out]
    assert all(r.address[-1] in "abcd" for r in rows if r.held_out)
    assert {label for label, _ in held} == {0, 1}
    assert _auc(held) >= 0.8


def test_features_of_a_busy_address_are_whole(spark):
    # Made-up transfers: 300 to one shop from 100 payers, two of three worth nothing; the shop creates a contract.
    rows = [(i, f"payer{i % 100}", "shop", Decimal(i // 100 % 3 // 2 * models.ETHER), 21000, Decimal(5), 1000 + i) for i in range(300)]
    rows.append((300, "shop", None, Decimal(models.ETHER), 21000, Decimal(7), 5000))
    features = {r.address: r for r in models.address_features(spark.createDataFrame(rows, schemas.TRANSACTIONS)).collect()}
    assert len(features) == 101
    shop = features["shop"].asDict()
    assert shop == {
        "address": "shop", "in_count": 300, "out_count": 1, "in_ether": 100.0, "out_ether": 1.0, "senders": 100,
        "recipients": 0, "in_zero": 200, "in_gp_sum": 1500.0, "in_gp_n": 300, "first_ts": 1000, "last_ts": 5000}
    assert (features["payer7"].out_count, features["payer7"].recipients, features["payer7"].in_gp_n) == (3, 1, None)


def test_clusters_cover_every_address(spark):
    d = tables_dir("sf0.01")
    tx, blocks = load_transactions(spark, d), load_blocks(spark, d)
    out = models.address_behaviour_clusters(tx, blocks)
    nodes = tx.selectExpr("explode(array(from_address, to_address)) AS a").where("a IS NOT NULL")
    miners = blocks.selectExpr("miner AS a")
    expected = nodes.union(miners).distinct().count()
    assert out.count() == expected
    assert out.select("address").distinct().count() == expected
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= set(range(4))


def test_forecast_follows_a_steady_series(spark):
    # Made-up transfers: exactly 20 a day for 200 days, then a forecast of 28 days.
    rows = [(1, "0x" + "1" * 40, "0x" + "2" * 40, Decimal(1), 21000, Decimal(1),
             1_500_000_000 + day * 86400 + i)
            for day in range(200) for i in range(20)]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    fc = models.daily_transaction_forecast(tx).collect()
    assert len(fc) == 28
    for r in fc:
        assert abs(r.forecast - 20) < 0.5
        assert r.lower <= r.forecast <= r.upper


def test_clusters_separate_hubs_from_one_off_senders(spark):
    # Made-up ledger: 4 hubs each paid by 300 one-off senders; hubs pay each other often.
    hubs = ["0x" + f"{i:040x}" for i in range(1, 5)]
    rows = []
    t = 1_500_000_000
    for h, hub in enumerate(hubs):
        for j in range(300):
            sender = "0x" + f"{10_000 + h * 1000 + j:040x}"
            rows.append((1, sender, hub, Decimal(10 ** 17), 21000, Decimal(10 ** 9), t + j * 600))
        for j in range(200):
            rows.append((2, hub, hubs[(h + 1) % 4], Decimal(10 ** 21), 50000, Decimal(2 * 10 ** 9),
                         t + j * 3600))
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    blocks = spark.createDataFrame([], schemas.BLOCKS)
    out = models.address_behaviour_clusters(tx, blocks, k=2).collect()
    got = {r.address: r.cluster for r in out}
    assert {r.profile for r in out if r.address in hubs} == {"exchange"}
    hub_clusters = {got[h] for h in hubs}
    assert len(hub_clusters) == 1
    others = [c for a, c in got.items() if a not in hubs]
    assert others and all(c not in hub_clusters for c in others)


def test_cluster_names_follow_the_profiles():
    profiles = [
        {"cluster": 0, "mined": 0.0, "counterparts": 1.0, "activity": 2.0},
        {"cluster": 1, "mined": 3.0, "counterparts": 2.0, "activity": 5.0},
        {"cluster": 2, "mined": 0.0, "counterparts": 9.0, "activity": 9.0},
        {"cluster": 3, "mined": 0.0, "counterparts": 4.0, "activity": 0.5},
    ]
    assert models.name_clusters(profiles) == {1: "miner", 2: "exchange", 3: "idle", 0: "trader"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_holds_its_own_on_held_out_days(spark, scale):
    from pyspark.sql import functions as F
    from ledgerlens.functions.time import epoch_day
    tx = load_transactions(spark, tables_dir(scale)).where("block_timestamp IS NOT NULL")
    last_day = tx.agg(F.max("block_timestamp")).first()[0] // 86400
    cut = (last_day - 27) * 86400
    train = tx.where(F.col("block_timestamp") < cut)
    forecast = {r.day: r.forecast for r in models.daily_transaction_forecast(train).collect()}
    actual = {r.day: r.n for r in tx.where(F.col("block_timestamp") >= cut)
              .groupBy(epoch_day("block_timestamp").alias("day")).agg(F.count("*").alias("n")).collect()}
    naive = train.where(F.col("block_timestamp") >= cut - 7 * 86400).count() / 7
    mae = sum(abs(forecast[d] - actual.get(d, 0)) for d in forecast) / len(forecast)
    naive_mae = sum(abs(naive - actual.get(d, 0)) for d in forecast) / len(forecast)
    assert len(forecast) == 28
    assert mae <= 1.1 * naive_mae
