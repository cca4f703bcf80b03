"""CSV exports: what they keep, and every report made from them."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import monthly_active_addresses
from ledgerlens.plans import activity, contracts, forks, fraud, gas, reports
from ledgerlens.plans import blocks as block_plans
from ledgerlens.sources import schemas, tables
from ledgerlens.sources.sinks import write_csv
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """The tables with odd rows, and a folder with their CSV exports."""
    folder, loaded = str(tmp_path_factory.mktemp("exports")), {}
    for name, load in {"eth_transactions": tables.load_transactions, "eth_contracts": tables.load_contracts,
                       "eth_blocks": tables.load_blocks, "scam_reports": tables.load_scams}.items():
        loaded[name] = load(spark, tables_dir("odd"))
        write_csv(loaded[name].repartition(3), f"{folder}/{name}.csv", header=True)
    return loaded, folder


def test_free_text_survives_an_export(spark, scratch_dir):
    # Made-up names with all that a CSV file could lose.
    names = ["a\nb", "a\r\nb", "\r", ' "x" ', "", None, "end\\", "a,b\\", '\\"', "  ", "9" * 38]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(
        *[F.col(f.name) if f.name == "name" else F.lit("k").alias(f.name) for f in schemas.SCAMS])
    write_csv(rows, f"{scratch_dir}/scams.csv", header=True)
    back = tables.read_scams_csv(spark, f"{scratch_dir}/scams.csv")
    assert sorted(map(repr, names)) == sorted(repr(r.name) for r in back.collect())


def test_reports_from_exports_equal_those_from_tables(spark, exported, scratch_dir):
    loaded, folder = exported
    tx, listed = loaded["eth_transactions"], loaded["eth_contracts"]
    out = f"{scratch_dir}/out"
    totals = {r.folder: r for r in reports.save_all_reports(spark, folder, out).collect()}
    assert list(totals) == list(reports.SAVED_REPORTS)
    monthly = activity.monthly_activity(tx)
    expected = {
        "num_transactions": monthly.select("month", "num_transaction"),
        "avg_value": monthly.select("month", "avg_value_monthly"),
        "top_10": contracts.top_contracts_by_value(tx, listed),
        "top_10_miners": block_plans.top_miners(loaded["eth_blocks"]),
        "lucrative_scam_wrong": fraud.scam_gas_by_category(tx, loaded["scam_reports"]),
        "wash_same_add": fraud.self_transfers(tx),
        "contract_gas_used": gas.contract_gas(tx, listed),
        "contract_cor_b": gas.top_contracts_value_and_gas(tx, listed),
        "top_10_distinct": contracts.top_distinct_contracts(tx, listed),
    }
    for window in forks.FORKS:
        prefix = reports.FORK_FOLDERS[window.name]
        expected[f"{prefix}_all"] = forks.fork_activity(tx, window)
        expected[f"{prefix}_profited"] = forks.fork_top_recipients(tx, window)
    assert set(expected) == set(totals)
    for name, rows in expected.items():
        saved = reports.read_report(spark, out, name)
        want = rows.collect()
        assert saved.columns == rows.columns, name
        assert sorted(map(repr, saved.collect())) == sorted(map(repr, want)), name
        column = reports.SAVED_REPORTS[name][1]
        amounts = [int(r[column]) for r in want if r[column] is not None] if column else []
        assert (totals[name].num_rows, totals[name].num_columns) == (len(want), len(rows.columns))
        assert totals[name].amount == (sum(amounts) if amounts else None), name
    with pytest.raises(FileExistsError):
        reports.save_all_reports(spark, folder, out)


def test_jobs_read_exports_where_there_are_no_tables(spark, exported):
    _, folder = exported
    assert (sorted(monthly_active_addresses(spark, folder).collect())
            == sorted(monthly_active_addresses(spark, tables_dir("odd")).collect()))
