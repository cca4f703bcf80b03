"""Shapes of the physical plans: what reaches the scan, what is shuffled,
and that no Python runs per row in the batch analyses."""

import pytest

from ledgerlens import jobs
from ledgerlens.functions import epoch_month
from ledgerlens.sources import ingest, published
from ledgerlens.sources.tables import load_transactions
from tests.conftest import tables_dir

BATCH_JOBS = [
    "monthly_transaction_count", "daily_activity", "daily_recipient_value", "monthly_active_addresses",
    "address_flow_summary", "top_senders_by_value", "monthly_top_recipients", "daily_gas_price_median",
    "rolling_7day_activity", "hourly_activity_profile", "top_contracts_by_value", "gas_guzzlers",
    "contract_usage_by_token_type", "contract_complexity_trend", "scam_value_by_category",
    "scam_victims", "self_transfers", "reciprocal_transfer_pairs", "dao_top_recipients",
    "fork_before_after_comparison", "block_transaction_count_check", "parse_ledger_lines",
    "top_contracts_from_raw_lines", "block_interval_stats", "miner_concentration",
]


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_per_row(spark, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["top_contracts_by_value", "top_miners", "top_senders_by_value",
                                  "gas_guzzlers", "dao_top_recipients", "top_distinct_contracts"])
def test_top_k_is_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))


def test_fork_window_reaches_the_scan(spark):
    text = plan(jobs.dao_top_recipients(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(block_timestamp," in text and "LessThan(block_timestamp," in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.value_by_recipient(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<to_address:string,value:decimal(38,0)>" in text


def test_top_k_per_month_limits_before_the_shuffle(spark):
    text = plan(jobs.monthly_top_recipients(spark, tables_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_value_and_gas_side_by_side_scan_transfers_once(spark):
    text = plan(jobs.top_contracts_value_and_gas(spark, tables_dir("sf0.001")))
    assert text.count("eth_transactions.parquet") == 1


def test_watch_list_is_broadcast(spark):
    text = plan(jobs.scam_value_by_category(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_transfers_are_aggregated_before_the_contract_join(spark):
    df = jobs.top_contracts_by_value(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate" in text[join_at:]


def test_bucketed_tables_join_without_a_shuffle(spark, scratch_dir):
    import os

    from ledgerlens.plans import quality
    from ledgerlens.sources.tables import load_blocks, load_transactions, save_bucketed
    d = tables_dir("sf0.001")
    tx = save_bucketed(load_transactions(spark, d), "tx_by_block", os.path.join(scratch_dir, "tx"),
                       "block_number", 8)
    blocks = save_bucketed(load_blocks(spark, d), "blocks_by_number", os.path.join(scratch_dir, "b"),
                           "number", 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = quality.orphan_transactions(tx, blocks)
        text = plan(orphans)
        expected = quality.orphan_transactions(load_transactions(spark, d), load_blocks(spark, d))
        assert sorted(orphans.collect()) == sorted(expected.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text and "Exchange" not in text


@pytest.mark.parametrize("distinct", [ingest._dedupe_in_order, lambda tx: published._distinct_by_month(tx.withColumn("month", epoch_month("block_timestamp")))])
def test_distinct_transfers_are_shuffled_once(spark, distinct):
    tx = load_transactions(spark, tables_dir("sf0.001"))
    found = distinct(tx)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert found.count() == tx.distinct().count()
