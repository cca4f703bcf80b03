"""Runnable jobs: each takes a session and the folder holding the ledger
tables (``eth_transactions``, ``eth_contracts``, ``eth_blocks``,
``scam_reports``, ``ledger_lines`` as Parquet) and returns its result as a
lazy DataFrame.

Jobs that save files (reports, loads, streams) write into a fresh folder
below the shared checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import activity, blocks as block_plans, building_blocks
from ledgerlens.plans import contracts as contract_plans
from ledgerlens.plans import flows, fraud, forks, gas, holdings, models, network, origins, quality, reports, taint
from ledgerlens.session import work_dir
from ledgerlens.sources import ingest, raw_lines, schemas
from ledgerlens.sources.tables import (
    BLOCKS_TABLE,
    CONTRACTS_TABLE,
    SCAMS_TABLE,
    TRANSACTIONS_TABLE,
    load_blocks,
    load_contracts,
    load_lines,
    load_scams,
    load_transactions,
    path_exists,
    read_blocks_csv,
    read_contracts_csv,
    read_scams_csv,
    read_transactions_csv,
    table_path,
)
from ledgerlens.streaming import jobs as sj


def _tx(spark, d):
    return load_transactions(spark, d)


# ------------------------------------------------------------------ activity

def monthly_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_activity_report(_tx(spark, tables_dir),
                                           work_dir(spark, "monthly_activity_report"))


def monthly_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_transaction_count(_tx(spark, tables_dir))


def monthly_average_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_average_value(_tx(spark, tables_dir))


def value_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.value_by_recipient(_tx(spark, tables_dir))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_activity(_tx(spark, tables_dir))


def daily_recipient_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_recipient_value(_tx(spark, tables_dir))


def monthly_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_active_addresses(_tx(spark, tables_dir))


def address_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.address_flow_summary(_tx(spark, tables_dir))


def top_senders_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_senders_by_value(_tx(spark, tables_dir))


def monthly_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_top_recipients(_tx(spark, tables_dir))


def large_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.large_transfers(_tx(spark, tables_dir))


def value_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.value_size_histogram(_tx(spark, tables_dir))


def daily_fee_offered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_fee_offered(_tx(spark, tables_dir))


def daily_gas_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_gas_price_median(_tx(spark, tables_dir))


def rolling_7day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_7day_activity(_tx(spark, tables_dir))


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_activity_profile(_tx(spark, tables_dir))


def address_first_seen_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.address_first_seen_by_month(_tx(spark, tables_dir))


def address_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.address_cohort_retention(_tx(spark, tables_dir))


def approx_monthly_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_monthly_active_addresses(_tx(spark, tables_dir))


def approx_daily_gas_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_gas_price_quantiles(_tx(spark, tables_dir))


def approx_heavy_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_heavy_recipients(_tx(spark, tables_dir))


# ----------------------------------------------------------------- contracts

def top_contracts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_contracts_report(_tx(spark, tables_dir), load_contracts(spark, tables_dir),
                                        work_dir(spark, "top_contracts_report"))


def top_contracts_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.top_contracts_by_value(_tx(spark, tables_dir),
                                                 load_contracts(spark, tables_dir))


def top_distinct_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.top_distinct_contracts(_tx(spark, tables_dir),
                                                 load_contracts(spark, tables_dir))


def reconcile_top_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.reconcile_top_contracts(_tx(spark, tables_dir),
                                                  load_contracts(spark, tables_dir))


def gas_guzzlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.gas_guzzlers(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def contract_usage_by_token_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.contract_usage_by_token_type(_tx(spark, tables_dir),
                                                       load_contracts(spark, tables_dir))


def contract_creations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.contract_creations_by_month(load_contracts(spark, tables_dir))


def idle_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.idle_contracts(load_contracts(spark, tables_dir), _tx(spark, tables_dir))


def approx_distinct_contract_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.approx_distinct_contract_callers(_tx(spark, tables_dir),
                                                           load_contracts(spark, tables_dir))


def contract_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.upsert_registry(load_contracts(spark, tables_dir),
                                  work_dir(spark, "contract_registry"))


# -------------------------------------------------------------------- blocks

def top_miners_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_miners_report(load_blocks(spark, tables_dir),
                                     work_dir(spark, "top_miners_report"))


def block_size_by_miner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.block_size_by_miner(load_blocks(spark, tables_dir))


def top_miners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.top_miners(load_blocks(spark, tables_dir))


def miner_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.miner_monthly_share(load_blocks(spark, tables_dir))


def miner_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.miner_concentration(load_blocks(spark, tables_dir))


def block_utilization_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.block_utilization_by_month(load_blocks(spark, tables_dir))


def block_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.block_interval_stats(load_blocks(spark, tables_dir))


def miner_fee_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.miner_fee_revenue(load_blocks(spark, tables_dir), _tx(spark, tables_dir))


# ----------------------------------------------------------------------- gas

def monthly_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.monthly_gas(_tx(spark, tables_dir))


def gas_by_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.gas_by_recipient(_tx(spark, tables_dir))


def contract_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.contract_gas(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def contract_block_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.contract_block_difficulty(load_contracts(spark, tables_dir),
                                         load_blocks(spark, tables_dir))


def top_contracts_value_and_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.top_contracts_value_and_gas(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def contract_gas_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contract_gas_report(_tx(spark, tables_dir), load_contracts(spark, tables_dir),
                                       work_dir(spark, "contract_gas_report"))


def contract_complexity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.contract_complexity_trend(_tx(spark, tables_dir), load_contracts(spark, tables_dir),
                                         load_blocks(spark, tables_dir))


def contract_value_gas_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gas.contract_value_gas_correlation(_tx(spark, tables_dir),
                                              load_contracts(spark, tables_dir))


# --------------------------------------------------------------------- fraud

def scam_gas_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scam_gas_report(_tx(spark, tables_dir), load_scams(spark, tables_dir),
                                   work_dir(spark, "scam_gas_report"))


def scam_gas_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_gas_by_category(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_value_by_category(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_watchlist(load_scams(spark, tables_dir))


def scam_watchlist_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.watchlist_rejects(load_scams(spark, tables_dir))


def scam_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_activity_by_month(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_victims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_victims(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_address_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_address_lifetime(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_outflow_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.scam_outflow_destinations(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def wash_trading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wash_trading_report(_tx(spark, tables_dir), work_dir(spark, "wash_trading_report"))


def self_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.self_transfers(_tx(spark, tables_dir))


def wash_trading_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.wash_trading_by_month(_tx(spark, tables_dir))


def reciprocal_transfer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.reciprocal_transfer_pairs(_tx(spark, tables_dir))


# --------------------------------------------------------------------- forks

def homestead_fork_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fork_report(_tx(spark, tables_dir), forks.HOMESTEAD,
                               work_dir(spark, "homestead_fork_report"))


def dao_fork_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fork_report(_tx(spark, tables_dir), forks.DAO,
                               work_dir(spark, "dao_fork_report"))


def byzantium_fork_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fork_report(_tx(spark, tables_dir), forks.BYZANTIUM,
                               work_dir(spark, "byzantium_fork_report"))


def homestead_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_activity(_tx(spark, tables_dir), forks.HOMESTEAD)


def homestead_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_top_recipients(_tx(spark, tables_dir), forks.HOMESTEAD)


def dao_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_activity(_tx(spark, tables_dir), forks.DAO)


def dao_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_top_recipients(_tx(spark, tables_dir), forks.DAO)


def byzantium_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_activity(_tx(spark, tables_dir), forks.BYZANTIUM)


def byzantium_top_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_top_recipients(_tx(spark, tables_dir), forks.BYZANTIUM)


def fork_before_after_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.fork_before_after_comparison(_tx(spark, tables_dir))


# ------------------------------------------------------------------- quality

def block_transaction_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.block_transaction_count_check(load_blocks(spark, tables_dir), _tx(spark, tables_dir))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_transactions(_tx(spark, tables_dir), load_blocks(spark, tables_dir))


def transaction_block_time_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.transaction_block_time_mismatch(_tx(spark, tables_dir),
                                                   load_blocks(spark, tables_dir))


# --------------------------------------------------------------------- loads

def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "ingest_transactions")
    ingest.ingest_transactions(_tx(spark, tables_dir), f"{base}/transactions", f"{base}/rejects")
    ingest.publish_ingested(spark, f"{base}/transactions", "ingested_transfers")
    return spark.table("ingested_transfers")


def transaction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "transaction_rejects")
    return ingest.load_rejects(_tx(spark, tables_dir), base)


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_deduplicated(_tx(spark, tables_dir), work_dir(spark, "dedupe_transactions"))


def parse_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.parse_ledger_lines(load_lines(spark, tables_dir))


def ledger_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.ledger_line_rejects(load_lines(spark, tables_dir))


def contract_first_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.contract_first_callers(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def exchange_flow_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.exchange_flow_by_month(_tx(spark, tables_dir))


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.month_end_balances(_tx(spark, tables_dir))


def holdings_concentration_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.holdings_concentration_by_month(_tx(spark, tables_dir))


def money_holding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.money_holding_time(_tx(spark, tables_dir))


def address_funding_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origins.address_funding_origins(_tx(spark, tables_dir))


def deposit_address_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origins.deposit_address_owners(_tx(spark, tables_dir))


def scam_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.scam_campaigns(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def enriched_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "enriched_transfers")
    wide = flows.enriched_transfers(_tx(spark, tables_dir), load_blocks(spark, tables_dir),
                                    load_contracts(spark, tables_dir), load_scams(spark, tables_dir))
    return flows.save_by_month(wide, path, "enriched_transfers_" + path.rsplit("/", 1)[-1])


def top_contracts_from_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.top_contracts_from_lines(load_lines(spark, tables_dir))


# -------------------------------------------------------------------- graph

def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.address_pagerank(_tx(spark, tables_dir))


def address_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.address_components(_tx(spark, tables_dir))


def address_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.address_communities(_tx(spark, tables_dir))


def scam_money_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taint.scam_money_share(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def scam_taint_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.scam_taint_hops(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def three_party_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.three_party_cycles(_tx(spark, tables_dir))


# ------------------------------------------------------------------- models

def scam_address_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.scam_address_classifier(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def address_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.address_behaviour_clusters(_tx(spark, tables_dir), load_blocks(spark, tables_dir))


def daily_transaction_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_transaction_forecast(_tx(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def _run_stream(spark: SparkSession, name: str, source: DataFrame, start, read) -> DataFrame:
    """Run a streaming query over every file present, then read its result."""
    base = work_dir(spark, name)
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    start(source, out, checkpoint).awaitTermination()
    return read(spark, out)


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    # A stream cannot name a single file, but a pattern matches a table of one
    # file as well as a folder of part files.
    return sj.read_stream(spark, table_path(tables_dir, name)[:-1] + "[t]", schema)


def _tx_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_stream(spark, tables_dir, TRANSACTIONS_TABLE, schemas.TRANSACTIONS)


def streaming_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_monthly_activity", _tx_stream(spark, tables_dir),
                       sj.start_monthly_activity, sj.read_monthly_activity)


def streaming_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_daily_activity", _tx_stream(spark, tables_dir),
                       sj.start_daily_activity, sj.read_daily_activity)


def streaming_self_transfer_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_self_transfer_alerts", _tx_stream(spark, tables_dir),
                       sj.start_self_transfer_alerts,
                       lambda s, out: sj.read_appended(s, out, schemas.TRANSACTIONS))


def streaming_large_transfer_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_large_transfer_alerts", _tx_stream(spark, tables_dir),
                       sj.start_large_transfer_alerts,
                       lambda s, out: sj.read_appended(s, out, schemas.TRANSACTIONS))


def streaming_scam_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    scams = load_scams(spark, tables_dir)
    return _run_stream(spark, "streaming_scam_alerts", _tx_stream(spark, tables_dir),
                       lambda df, out, cp: sj.start_scam_alerts(df, scams, out, cp),
                       lambda s, out: sj.read_appended(s, out, sj.SCAM_ALERT_SCHEMA))


def streaming_dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_dedupe_transactions", _tx_stream(spark, tables_dir),
                       sj.start_dedupe_transactions,
                       lambda s, out: sj.read_appended(s, out, schemas.TRANSACTIONS))


def streaming_address_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_address_sessions", _tx_stream(spark, tables_dir),
                       sj.start_address_sessions, sj.read_address_sessions)


def streaming_session_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_stream(spark, "streaming_session_changes", _tx_stream(spark, tables_dir),
                       sj.start_session_changes,
                       lambda s, out: sj.read_appended(s, out, sj.SESSION_CHANGE_SCHEMA))


def streaming_miner_blocks_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = _table_stream(spark, tables_dir, BLOCKS_TABLE, schemas.BLOCKS)
    return _run_stream(spark, "streaming_miner_blocks_per_hour", blocks,
                       sj.start_miner_blocks_per_hour, sj.read_miner_blocks_per_hour)


# ----------------------------------------------------------- building blocks

def _csv_export(spark: SparkSession, tables_dir: str, table: str, load, read) -> DataFrame:
    """The typed scan of a table's CSV export; where the folder has none, the
    table is exported first."""
    export = table_path(tables_dir, table, "csv")
    if path_exists(spark, export):
        return read(spark, export)
    return building_blocks.csv_round_trip(load(spark, tables_dir), work_dir(spark, f"{table}_export"), read)


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, TRANSACTIONS_TABLE, load_transactions, read_transactions_csv)


def read_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, CONTRACTS_TABLE, load_contracts, read_contracts_csv)


def read_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, BLOCKS_TABLE, load_blocks, read_blocks_csv)


def read_scams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, SCAMS_TABLE, load_scams, read_scams_csv)


def read_mixed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.read_mixed_records(load_lines(spark, tables_dir))


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.saved_top_miners(load_blocks(spark, tables_dir), work_dir(spark, "write_csv"))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.project_columns(_tx(spark, tables_dir))


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.derive_month(_tx(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.rename_by_position(_tx(spark, tables_dir))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.drop_join_key(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def filter_self_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.filter_self_transfer(_tx(spark, tables_dir))


def filter_day_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forks.filter_day_window(_tx(spark, tables_dir), forks.DAO)


def drop_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.malformed_records_dropped(load_lines(spark, tables_dir))


def join_contract_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.contract_totals_joined(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def join_contract_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.join_contract_blocks(load_contracts(spark, tables_dir), load_blocks(spark, tables_dir))


def join_scam_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.join_scam_transactions(_tx(spark, tables_dir), load_scams(spark, tables_dir))


def join_contract_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_plans.join_contract_membership(_tx(spark, tables_dir),
                                                   load_contracts(spark, tables_dir))


def join_top_contract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.top_contract_metrics(_tx(spark, tables_dir), load_contracts(spark, tables_dir))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_transaction_count(_tx(spark, tables_dir))


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.value_by_recipient(_tx(spark, tables_dir))


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_average_value(_tx(spark, tables_dir))


def group_count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.non_null_values_per_month(_tx(spark, tables_dir))


def group_representative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.representative_recipient_per_month(_tx(spark, tables_dir))


def group_multi_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.value_and_gas_per_recipient(_tx(spark, tables_dir))


def group_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_recipient_values(_tx(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.monthly_activity_shape(_tx(spark, tables_dir))


def sort_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.self_transfers(_tx(spark, tables_dir))


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_plans.top_miners(load_blocks(spark, tables_dir))


def epoch_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.month_of_time(_tx(spark, tables_dir))


def epoch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.day_of_time(_tx(spark, tables_dir))


def date_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.day_bounds(_tx(spark, tables_dir))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return building_blocks.line_fields(load_lines(spark, tables_dir))
