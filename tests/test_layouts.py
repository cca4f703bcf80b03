"""How much of the tables the plans move, where results alone do not show it."""

import re

import pytest

from ledgerlens import jobs
from ledgerlens.plans.models import address_features
from ledgerlens.plans.quality import transaction_block_time_mismatch
from ledgerlens.sources.tables import load_blocks, load_transactions
from tests.conftest import tables_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    """Tables count as too large for a broadcast unless a plan asks for one."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("job", [jobs.gas_guzzlers, jobs.approx_distinct_contract_callers])
def test_contracts_and_transfers_meet_without_a_join(spark, no_broadcast, job):
    assert "Join" not in plan_of(job(spark, tables_dir("sf0.01")))


def test_callers_are_counted_once(spark, no_broadcast):
    """Ranks and callers come from one count, so the transfers are not read again."""
    assert "parquet" not in plan_of(jobs.contract_first_callers(spark, tables_dir("sf0.01"))).lower()


def test_whole_transfers_are_not_shuffled_to_compare_times(spark, no_broadcast):
    folder = tables_dir("sf0.01")
    plan = plan_of(transaction_block_time_mismatch(load_transactions(spark, folder), load_blocks(spark, folder)))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_behaviour_sums_transfers_before_they_are_repeated_for_both_sides(spark):
    plan = plan_of(address_features(load_transactions(spark, tables_dir("sf0.01"))))
    assert "Exchange hashpartitioning(from_address" in plan


def test_behaviour_holds_no_pairs_of_addresses_before_the_shuffle(spark):
    plan = plan_of(address_features(load_transactions(spark, tables_dir("sf0.01"))))
    for side in ("from_address", "to_address"):
        assert re.search(rf"Exchange hashpartitioning\({side}#.*\n\W*Project ", plan)
