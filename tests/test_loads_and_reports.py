"""Loads that can be rerun, the CSV reports, and raw-line parsing."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ledgerlens.plans import reports
from ledgerlens.plans.contracts import contract_registry
from ledgerlens.sources import ingest, raw_lines
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS
from ledgerlens.sources.tables import load_blocks, load_contracts, load_transactions
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def tx(spark):
    return load_transactions(spark, tables_dir("odd"))


def _bag(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_ingest_splits_rows_and_reruns_idempotently(tx, scratch_dir):
    table, rejects = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r")
    valid, bad = ingest.ingest_transactions(tx, table, rejects)
    n_valid, n_bad = valid.count(), bad.count()
    assert n_valid + n_bad == tx.count()
    assert n_bad > 0
    first = _bag(valid, TRANSACTION_COLUMNS + ["month"])
    reasons = set(r.reason for r in bad.select("reason").distinct().collect())
    assert reasons <= set(ingest.REJECT_RULES)
    # A rerun replaces the load's files, so the result is read again.
    valid2, bad2 = ingest.ingest_transactions(tx, table, rejects)
    assert _bag(valid2, TRANSACTION_COLUMNS + ["month"]) == first
    assert bad2.count() == n_bad


def test_ingest_into_a_fresh_target_gives_the_same_rows(tx, scratch_dir):
    a, _ = ingest.ingest_transactions(tx, os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ar"))
    b, _ = ingest.ingest_transactions(tx, os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "br"))
    assert _bag(a, TRANSACTION_COLUMNS) == _bag(b, TRANSACTION_COLUMNS)


def test_reject_reasons_follow_the_rule_order(spark):
    from decimal import Decimal
    from ledgerlens.sources import schemas
    good = "0x" + "ab" * 20
    rows = [  # made-up rows, one per rule, plus a valid one
        (None, None, None, None, None, Decimal(1), None),
        (1, None, good, Decimal(1), 1, Decimal(1), 5),
        (1, good, good, Decimal(1), 1, Decimal(1), None),
        (1, "0xnothex", good, Decimal(1), 1, Decimal(1), 5),
        (1, good, "0x12", Decimal(1), 1, Decimal(1), 5),
        (1, good, good, Decimal(-1), 1, Decimal(1), 5),
        (1, good.upper().replace("0X", "0x"), None, None, None, Decimal(0), 5),
    ]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    got = [r.reason for r in ingest.transaction_rejects(df).collect()]
    assert got == ingest.REJECT_RULES
    assert ingest.valid_transactions(df).count() == 1


def test_registry_merge_is_idempotent_and_split_invariant(spark, scratch_dir):
    contracts = load_contracts(spark, tables_dir("odd"))
    cols = ["address", "is_erc20", "is_erc721", "block_number", "block_timestamp", "listings"]
    whole = _bag(contract_registry(contracts), cols)
    store = os.path.join(scratch_dir, "reg")
    assert _bag(ingest.upsert_registry(contracts, store, "all"), cols) == whole
    assert _bag(ingest.upsert_registry(contracts, store, "all"), cols) == whole
    halves = contracts.randomSplit([0.5, 0.5], seed=3)
    split_store = os.path.join(scratch_dir, "reg2")
    ingest.upsert_registry(halves[1], split_store, "second")
    assert _bag(ingest.upsert_registry(halves[0], split_store, "first"), cols) == whole


def test_dedupe_counts_copies_and_merges_without_new_copies(tx, scratch_dir):
    store = os.path.join(scratch_dir, "dd")
    d1 = ingest.load_deduplicated(tx, store, "one")
    total = d1.agg({"copies": "sum"}).first()[0]
    distinct_rows = d1.count()
    assert total == tx.count()
    assert distinct_rows == tx.distinct().count()
    d2 = ingest.load_deduplicated(tx, store, "one")
    assert d2.agg({"copies": "sum"}).first()[0] == total
    merged = ingest.merge_dedupe(ingest.dedupe_transactions(tx), ingest.dedupe_transactions(tx))
    assert merged.count() == distinct_rows
    assert merged.agg({"copies": "sum"}).first()[0] == 2 * total


def _parts_written(store):
    return {tuple(path.parts[-2:]) for path in Path(store).glob("load_id=*/attempt=*")}


def test_small_load_rebuilds_only_the_parts_it_touches(spark, scratch_dir):
    tx = load_transactions(spark, tables_dir("sf0.01"))
    few = tx.where("block_number between 2000000 and 2250000")
    store, cols = os.path.join(scratch_dir, "dd"), [*TRANSACTION_COLUMNS, "copies"]
    ingest.load_deduplicated(tx, store, "history")
    before = _parts_written(f"{store}/distinct/data")
    got = ingest.load_deduplicated(few, store, "few")
    new = {part for part, _ in _parts_written(f"{store}/distinct/data") - before}
    assert new == {"load_id=20", "load_id=21", "load_id=22"} and len(before) > 30
    assert _bag(got, cols) == _bag(ingest.dedupe_transactions(tx.unionByName(few)), cols)
    # The load is corrected: its rows now lie in another part and leave the old ones.
    other = tx.where("block_number between 3000000 and 3050000")
    got = ingest.load_deduplicated(other, store, "few")
    assert _bag(got, cols) == _bag(ingest.dedupe_transactions(tx.unionByName(other)), cols)


def test_empty_load_changes_nothing(tx, scratch_dir):
    store = os.path.join(scratch_dir, "dd")
    assert ingest.load_deduplicated(tx.where("false"), store, "none").count() == 0
    n = ingest.load_deduplicated(tx, store, "all").count()
    assert ingest.load_deduplicated(tx.where("false"), store, "none").count() == n


def test_reports_write_their_folders_and_refuse_to_overwrite(spark, scratch_dir):
    d = tables_dir("sf0.001")
    tx, contracts, blocks = (load_transactions(spark, d), load_contracts(spark, d),
                             load_blocks(spark, d))
    out = os.path.join(scratch_dir, "reports")
    reports.monthly_activity_report(tx, out)
    reports.top_contracts_report(tx, contracts, out)
    reports.top_miners_report(blocks, out)
    reports.contract_gas_report(tx, contracts, out)
    from ledgerlens.plans import forks
    reports.fork_report(tx, forks.DAO, out)
    for folder in ["num_transactions", "avg_value", "top_10", "top_10_miners", "contract_gas_used",
                   "contract_cor_b", "fork_d_all", "fork_d_profited"]:
        assert os.path.exists(os.path.join(out, folder, "_SUCCESS")), folder
    first_line = open(next(os.path.join(out, "top_10", f) for f in sorted(os.listdir(os.path.join(out, "top_10")))
                           if f.endswith(".csv") and os.path.getsize(os.path.join(out, "top_10", f)) > 0)).readline()
    assert not first_line.startswith("address")
    with pytest.raises(AnalysisException):
        reports.top_miners_report(blocks, out)


def test_raw_lines_never_fail_and_count_what_they_drop(spark):
    lines = [  # made-up export lines, good and deliberately broken
        "block_number,from_address,to_address,value,gas,gas_price,block_timestamp",
        "address,is_erc20,is_erc721,block_number,block_timestamp",
        "10,0xa,0xb,1000,21000,5,1500000000",
        "11,0xa,,4.5e+3,21000,5,1500000000\r",
        "12,0xa,0xb,1.5,21000,5,1500000000",
        "13,0xa,0xb,NaN,21000,5,1500000000",
        "14,0xa,0xb,0x10,21000,5,1500000000",
        "15,0xa,0xb,,21000,5,1500000000",
        "16,0xa,0xb,7,21000,5",
        "0xc,TRUE,false,20,2016-01-01 00:00:00 UTC",
        "0xc,true,false,20,2016-01-01 00:00:00 UTC",
        "0xd,yes,false,21,2016-01-01 00:00:00 UTC",
        "\"17\",\"0xa\",\"0xb,9,21000,5,1500000000\"",
        "",
        "x" * 5000,
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    parsed = raw_lines.parse_ledger_lines(df).collect()
    kinds = [(r.kind, r.block_number, r.address, r.value) for r in parsed]
    assert kinds == [("transfer", 10, "0xb", 1000), ("transfer", 11, None, 4500),
                     ("contract", 20, "0xc", None), ("contract", 20, "0xc", None)]
    dropped = raw_lines.ledger_line_rejects(df).collect()
    assert len(dropped) + len(parsed) == len(lines)
    assert {r.reason for r in dropped if r.line in ("", "x" * 5000)} == {"field_count"}
    top = raw_lines.top_contracts_from_lines(df).collect()
    assert [(r.address, int(r.total_value)) for r in top] == [("0xc", 0), ("0xd", 0)]


def test_numbers_in_raw_lines(spark):
    # Amounts made up to need exact reading of exponents, and to finish at once.
    whole = {"1500e-2": 15, "0e-3": 0, "0e50": 0, "0.0": 0, "1.50e1": 15, "-7": -7, "0e-999999999999": 0}
    broken = ["1e-1", "15e-2", "1e-999999999", "1e999999999", "1e99999999999999", "0.5", "e5", "."]
    lines = [f"1,0xa,0xb,{v},1,1,1" for v in [*whole, *broken]] + ["2,0xa,0xb,1,1,1,1\r", "2,0xa,0xb,1,1,1,1\r\r"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert [int(r.value) for r in raw_lines.parse_ledger_lines(df).collect()] == [*whole.values(), 1]
    assert [r.reason for r in raw_lines.ledger_line_rejects(df).collect()] == ["bad_field"] * (len(broken) + 1)
    mixed = {r.value if r.value is None else int(r.value) for r in raw_lines.read_mixed_records(df.where("line like '%e-999999999,%' or line like '%0.5,%'")).collect()}
    assert mixed == {0, 1}


def test_reports_read_the_input_once(spark, scratch_dir):
    from ledgerlens.plans import forks, reports
    d = tables_dir("sf0.001")
    tx, contracts = load_transactions(spark, d), load_contracts(spark, d)
    for i, report in enumerate([lambda out: reports.monthly_activity_report(tx, out), lambda out: reports.wash_trading_report(tx, out),
                                lambda out: reports.top_contracts_report(tx, contracts, out),
                                lambda out: reports.contract_gas_report(tx, contracts, out),
                                lambda out: reports.fork_report(tx, forks.DAO, out)]):
        saved = report(f"{scratch_dir}/report{i}")
        assert "parquet" not in saved._jdf.queryExecution().toString().lower()
        assert saved.collect() == report(None).collect()


def test_shared_aggregates_give_the_same_results(spark):
    from ledgerlens.plans import forks, gas
    d = tables_dir("sf0.01")
    tx, contracts = load_transactions(spark, d), load_contracts(spark, d)
    for window in forks.FORKS:
        per = forks.window_recipient_measures(tx, window)
        assert sorted(forks.daily_totals_from_measures(per).collect()) == sorted(
            forks.fork_activity(tx, window).collect())
        assert forks.top_recipients_from_measures(per).collect() == forks.fork_top_recipients(
            tx, window).collect()
    joined = gas.contracts_with_totals(tx, contracts)
    assert sorted(gas.contract_gas_from_totals(joined).collect()) == sorted(
        gas.contract_gas(tx, contracts).collect())


def test_uncommitted_attempts_are_never_read(spark, scratch_dir):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    from ledgerlens.sources import loads
    schema = StructType([StructField("x", LongType())])
    table = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(i,) for i in range(5)], schema)
    loads.write_load(rows, table, "a")
    # A run that stopped after writing its rows but before committing them.
    (rows.withColumn("load_id", F.lit("a")).withColumn("attempt", F.lit("stopped"))
     .write.mode("append").partitionBy("load_id", "attempt").parquet(os.path.join(table, "data")))
    assert sorted(r.x for r in loads.read_loads(spark, table, schema).collect()) == list(range(5))
    loads.write_load(rows, table, "a")
    loads.write_load(rows.where("x < 2"), table, "b")
    got = sorted((r.load_id, r.x) for r in loads.read_loads(spark, table, schema).collect())
    assert got == [("a", i) for i in range(5)] + [("b", 0), ("b", 1)]
