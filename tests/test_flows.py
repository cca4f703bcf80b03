"""Campaigns and the wide transfer table against plain Python; streams over a
table stored as a folder of part files."""

import os
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans import flows
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import load_transactions
from tests.conftest import tables_dir

A, B, C = ("0x" + d * 40 for d in "abc")


def test_campaigns_link_reports_through_others(spark):
    # Made-up reports: 1-2 share an address, 2-3 a name, 4 stands alone.
    rows = [("1", A.upper().replace("0X", "0x"), "x.example"), ("2", " " + A, "y.example"), ("3", B, " Y.example"),
            ("4", "not an address", ""), ("4", "not an address", "")]
    scams = spark.createDataFrame([(i, a, n) for i, a, n in rows], "id string, index string, name string")
    tx = spark.createDataFrame([(A, C, Decimal(5)), (A, C, Decimal(5)), (B, A, None), (C, A, Decimal(9))], "to_address string, from_address string, value decimal(38,0)")
    found = {r.campaign: tuple(r)[1:] for r in flows.scam_campaigns(tx, scams).collect()}
    assert found == {"1": (3, 2, 3, 2, 10), "4": (1, 0, 0, 0, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_table_keeps_every_transfer(spark, scale):
    tx = load_transactions(spark, tables_dir(scale))
    wide = jobs.enriched_transfers(spark, tables_dir(scale))
    assert dict(wide.dtypes)["month"] == "string"
    assert wide.select(tx.columns).exceptAll(tx).count() == 0 and wide.count() == tx.count()
    assert {r[0] for r in wide.select("recipient_type").distinct().collect()} >= {"creation", "contract", "account"}


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    for name in ("eth_transactions", "eth_blocks"):
        table = spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(4).write.parquet(f"{scratch_dir}/{name}.parquet")
    tx = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{scratch_dir}/eth_transactions.parquet")
    large = jobs.streaming_large_transfer_alerts(spark, scratch_dir)
    assert sorted(map(str, large.collect())) == sorted(map(str, jobs.large_transfers(spark, scratch_dir).select(large.columns).collect()))
    monthly = jobs.streaming_monthly_activity(spark, scratch_dir)
    assert sum(r.num_transaction for r in monthly.collect()) == tx.count()
    assert jobs.streaming_miner_blocks_per_hour(spark, scratch_dir).count() > 0
