"""Laws that tie the results together."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import activity, forks
from ledgerlens.sources.tables import load_transactions
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tx(spark, request):
    return load_transactions(spark, tables_dir(request.param))


def test_monthly_counts_sum_to_the_input_rows(tx):
    total = activity.monthly_transaction_count(tx).agg(F.sum("num_transaction")).first()[0]
    assert total == tx.count()


def test_value_totals_agree_across_groupings(tx):
    whole = tx.agg(F.sum("value")).first()[0]
    by_recipient = activity.value_by_recipient(tx).agg(F.sum("total_value")).first()[0]
    by_day = activity.daily_activity(tx).agg(F.sum("total_value")).first()[0]
    by_day_recipient = activity.daily_recipient_value(tx).agg(F.sum("address_value")).first()[0]
    assert whole == by_recipient == by_day == by_day_recipient


def test_fork_days_are_the_daily_rows_of_the_window(tx):
    daily = {r.day: r for r in activity.daily_activity(tx).collect()}
    for window in forks.FORKS:
        for r in forks.fork_activity(tx, window).collect():
            assert r.day > window.after_day and r.day < window.before_day
            assert daily[r.day] == r


def test_new_addresses_sum_to_distinct_addresses(tx):
    new = activity.address_first_seen_by_month(tx).agg(F.sum("new_addresses")).first()[0]
    timed = tx.where("block_timestamp IS NOT NULL")
    distinct = (timed.select(F.explode(F.array("from_address", "to_address")).alias("a"))
                .where("a IS NOT NULL").distinct().count())
    assert new == distinct


def test_results_do_not_depend_on_partitioning(tx):
    a = sorted(activity.monthly_active_addresses(tx).collect())
    b = sorted(activity.monthly_active_addresses(tx.repartition(7, "to_address")).collect())
    assert a == b
