"""The saved reports: each computes its result(s) and, given an output
folder, writes them as headerless CSV folders that refuse to overwrite.

The returned DataFrame is the report's main result.  When files are written it
is stored first, so the input is read once for the files and the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import activity, blocks as block_plans, contracts as contract_plans
from ledgerlens.plans import fraud, forks, gas
from ledgerlens.session import reliable_checkpoint, work_dir
from ledgerlens.sources import raw_lines, tables
from ledgerlens.sources.sinks import write_csv


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def monthly_activity_report(tx: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Transfers and mean Wei per UTC month; saves ``num_transactions`` and
    ``avg_value``.

    Both files come from one aggregate, so the transfers are scanned once.
    """
    result = activity.monthly_activity(tx)
    if out_dir:
        result = reliable_checkpoint(result)
        write_csv(result.select("month", "num_transaction"), _out(out_dir, "num_transactions"))
        write_csv(result.select("month", "avg_value_monthly"), _out(out_dir, "avg_value"))
    return result


def top_contracts_report(tx: DataFrame, contracts: DataFrame, out_dir: str | None = None,
                         k: int = 10) -> DataFrame:
    """The ten contract rows that received the most Wei; saves ``top_10``."""
    result = contract_plans.top_contracts_by_value(tx, contracts, k)
    if out_dir:
        result = reliable_checkpoint(result)
        write_csv(result, _out(out_dir, "top_10"))
    return result


def top_miners_report(blocks: DataFrame, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ten miners by total block size; saves ``top_10_miners``."""
    result = block_plans.top_miners(blocks, k)
    if out_dir:
        result = reliable_checkpoint(result)
        write_csv(result, _out(out_dir, "top_10_miners"))
    return result


def scam_gas_report(tx: DataFrame, scams: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Gas offered to reported addresses per (category, status); saves
    ``lucrative_scam_wrong`` (the folder name records that gas, not Wei, is
    measured)."""
    result = fraud.scam_gas_by_category(tx, scams)
    if out_dir:
        result = reliable_checkpoint(result)
        write_csv(result, _out(out_dir, "lucrative_scam_wrong"))
    return result


def wash_trading_report(tx: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every self-transferring address, sorted by count; saves ``wash_same_add``."""
    result = fraud.self_transfers(tx)
    if out_dir:
        result = reliable_checkpoint(result)
        write_csv(result, _out(out_dir, "wash_same_add"))
    return result


def contract_gas_report(tx: DataFrame, contracts: DataFrame, out_dir: str | None = None,
                        k: int = 10) -> DataFrame:
    """The top-value contracts with Wei and gas side by side (saved as
    ``contract_cor_b``), and every paid contract row's lifetime gas (saved as
    ``contract_gas_used``)."""
    if not out_dir:
        return gas.top_contracts_value_and_gas(tx, contracts, k)
    # One per-recipient aggregate joined to the contracts serves both files.
    joined = reliable_checkpoint(gas.contracts_with_totals(tx, contracts))
    write_csv(gas.contract_gas_from_totals(joined), _out(out_dir, "contract_gas_used"))
    result = reliable_checkpoint(gas.top_value_and_gas_from_totals(joined, k))
    write_csv(result, _out(out_dir, "contract_cor_b"))
    return result


FORK_FOLDERS = {"homestead": "fork_h", "dao": "fork_d", "byzantium": "fork_b"}


def fork_report(tx: DataFrame, window: forks.ForkWindow, out_dir: str | None = None,
                k: int = 10) -> DataFrame:
    """The top (day, recipient) pairs of a fork window (saved as
    ``fork_?_profited``) and the window's daily totals (``fork_?_all``)."""
    if not out_dir:
        return forks.fork_top_recipients(tx, window, k)
    # One (day, recipient) aggregate of the window serves both files.
    per = reliable_checkpoint(forks.window_recipient_measures(tx, window))
    prefix = FORK_FOLDERS.get(window.name, f"fork_{window.name}")
    write_csv(forks.daily_totals_from_measures(per), _out(out_dir, f"{prefix}_all"))
    result = reliable_checkpoint(forks.top_recipients_from_measures(per, k))
    write_csv(result, _out(out_dir, f"{prefix}_profited"))
    return result


_FORK_ALL = "day string, total_avg_gas double, total_gas_price decimal(38,0), total_value decimal(38,0)"
_FORK_PROFITED = "day string, to_address string, address_value decimal(38,0)"
_CONTRACT = "address string, is_erc20 boolean, is_erc721 boolean, block_number bigint, block_timestamp string"
# Every saved folder: its columns and the one that its control total adds up.
SAVED_REPORTS = {
    "num_transactions": ("month string, num_transaction bigint", "num_transaction"),
    "avg_value": ("month string, avg_value_monthly double", None),
    "top_10": (f"{_CONTRACT}, to_address string, total_value decimal(38,0)", "total_value"),
    "top_10_miners": ("miner string, total_size bigint", "total_size"),
    "lucrative_scam_wrong": ("category string, status string, total_gas bigint, gas_count bigint", "total_gas"),
    "wash_same_add": ("from_address string, to_address string, total_trade_value decimal(38,0), "
                      "num_of_transactions bigint, month string", "total_trade_value"),
    "contract_gas_used": (f"{_CONTRACT}, gas_used bigint", "gas_used"),
    "contract_cor_b": ("to_address string, total_value decimal(38,0), total_gas bigint, address string, "
                       "block_number bigint, block_timestamp string, service_value decimal(38,0)", "total_value"),
    "fork_h_all": (_FORK_ALL, "total_value"),
    "fork_d_all": (_FORK_ALL, "total_value"),
    "fork_b_all": (_FORK_ALL, "total_value"),
    "fork_h_profited": (_FORK_PROFITED, "address_value"),
    "fork_d_profited": (_FORK_PROFITED, "address_value"),
    "fork_b_profited": (_FORK_PROFITED, "address_value"),
    "top_10_distinct": ("address string, total_value decimal(38,0)", "total_value"),
}


def read_report(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    """A saved report with its column names and types."""
    return tables.read_csv(spark, _out(out_dir, folder), SAVED_REPORTS[folder][0], header=False, multi_line=True)


def save_all_reports(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Run every report on the CSV exports ``eth_transactions.csv``,
    ``eth_contracts.csv``, ``eth_blocks.csv`` and ``scam_reports.csv`` of a folder
    and save the results below ``out_dir``, which must not exist yet.

    Returns a control total for each saved folder, read back from it:
    ``folder``, ``num_rows``, ``num_columns`` and ``amount``, the sum of its main
    column.  The transfers are parsed once and kept as Parquet for all reports;
    ``top_10_distinct`` reads the transfer and contract exports as plain lines.
    """
    if tables.path_exists(spark, out_dir):
        raise FileExistsError(f"the output folder {out_dir} exists already")
    exports = [tables.table_path(exports_dir, name, "csv") for name in
               (tables.TRANSACTIONS_TABLE, tables.CONTRACTS_TABLE, tables.BLOCKS_TABLE, tables.SCAMS_TABLE)]
    parsed = work_dir(spark, "exported_transfers")
    tables.read_transactions_csv(spark, exports[0]).write.parquet(parsed)
    tx, contracts = spark.read.parquet(parsed), tables.read_contracts_csv(spark, exports[1])
    monthly_activity_report(tx, out_dir)
    top_contracts_report(tx, contracts, out_dir)
    top_miners_report(tables.read_blocks_csv(spark, exports[2]), out_dir)
    scam_gas_report(tx, tables.read_scams_csv(spark, exports[3]), out_dir)
    wash_trading_report(tx, out_dir)
    contract_gas_report(tx, contracts, out_dir)
    for window in forks.FORKS:
        fork_report(tx, window, out_dir)
    distinct = raw_lines.top_contracts_from_lines(tables.read_lines(spark, *exports[:2]))
    write_csv(distinct, _out(out_dir, "top_10_distinct"))
    return control_totals(spark, out_dir)


def control_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows, columns and exact sum of the main column of every saved report."""
    totals = []
    for folder, (_, column) in SAVED_REPORTS.items():
        saved = read_report(spark, out_dir, folder)
        amount = F.sum(F.col(column).cast("decimal(38,0)")) if column else F.lit(None)
        totals.append(saved.agg(F.count(F.lit(1)).alias("num_rows"), amount.cast("decimal(38,0)").alias("amount"))
                      .select(F.lit(folder).alias("folder"), "num_rows", F.lit(len(saved.columns)).alias("num_columns"),
                              "amount"))
    return reduce(DataFrame.unionByName, totals)
