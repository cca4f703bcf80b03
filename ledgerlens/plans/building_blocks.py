"""The small operators the analyses are built from, each shown on the
ledger tables: typed scans and CSV round trips, projections, filters, joins,
aggregates, sorts and scalar time functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions import epoch_day, epoch_month
from ledgerlens.functions.time import date_bound_seconds
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.activity import daily_activity, monthly_activity
from ledgerlens.plans.blocks import top_miners
from ledgerlens.plans.contracts import (
    TOP_CONTRACT_TIES,
    join_contract_totals,
    join_top_contract_metrics,
    recipient_totals,
    value_totals,
)
from ledgerlens.sources.raw_lines import NUMBER_PATTERN, split_fields
from ledgerlens.sources.schemas import CONTRACT_COLUMNS
from ledgerlens.sources.sinks import write_csv


def csv_round_trip(df: DataFrame, folder: str, reader) -> DataFrame:
    """Write ``df`` as CSV with a header into ``folder`` and read it back
    with ``reader(spark, folder)``."""
    write_csv(df, folder, header=True)
    return reader(df.sparkSession, folder)


TOP_MINERS_CSV_SCHEMA = StructType([StructField("miner", StringType()),
                                    StructField("total_size", LongType())])


def saved_top_miners(blocks: DataFrame, folder: str) -> DataFrame:
    """Save the top miners as a headerless CSV folder and read it back typed."""
    write_csv(top_miners(blocks), folder)
    return blocks.sparkSession.read.schema(TOP_MINERS_CSV_SCHEMA).csv(folder)


def project_columns(tx: DataFrame) -> DataFrame:
    return tx.select("to_address", "value")


def derive_month(tx: DataFrame) -> DataFrame:
    return tx.withColumn("month", epoch_month("block_timestamp"))


def rename_by_position(tx: DataFrame) -> DataFrame:
    return value_totals(tx).toDF("address", "total_value")


def drop_join_key(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    gas = tx.groupBy("to_address").agg(F.sum("gas").alias("gas_used"))
    return join_contract_totals(contracts, gas).drop("to_address")


def malformed_records_dropped(lines: DataFrame) -> DataFrame:
    """Raw lines that the mixed-record router keeps (7 fields with a numeric
    4th field, or 5 fields not starting with ``address``)."""
    fields = split_fields("line")
    n = F.size(fields)
    keep = (((n == 7) & F.get(fields, 3).rlike(NUMBER_PATTERN))
            | ((n == 5) & (F.get(fields, 0) != F.lit("address"))))
    return lines.where(F.coalesce(keep, F.lit(False)))


def contract_totals_joined(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    return join_contract_totals(contracts, value_totals(tx))


def join_contract_blocks(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    return contracts.join(blocks, contracts["block_number"] == blocks["number"], "inner")


def top_contract_metrics(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The per-recipient Wei and gas aggregate joined to the top-k contract rows."""
    totals = recipient_totals(tx).select("to_address", "total_value", "total_gas")
    top = top_k(join_contract_totals(contracts, value_totals(tx)).select(*CONTRACT_COLUMNS, "total_value"),
                "total_value", k, TOP_CONTRACT_TIES)
    top = top.select("address", "block_number", "block_timestamp",
                     F.col("total_value").alias("service_value"))
    return join_top_contract_metrics(totals, top)


def non_null_values_per_month(tx: DataFrame) -> DataFrame:
    return tx.groupBy(epoch_month("block_timestamp").alias("month")).agg(
        F.count("value").alias("value_count"))


def representative_recipient_per_month(tx: DataFrame) -> DataFrame:
    return tx.groupBy(epoch_month("block_timestamp").alias("month")).agg(
        F.min("to_address").alias("to_address"))


def value_and_gas_per_recipient(tx: DataFrame) -> DataFrame:
    return recipient_totals(tx).select("to_address", "total_value", "total_gas")


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count of a result, as one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_columns"))


def monthly_activity_shape(tx: DataFrame) -> DataFrame:
    return table_shape(monthly_activity(tx))


def month_of_time(tx: DataFrame) -> DataFrame:
    return tx.select("block_timestamp", epoch_month("block_timestamp").alias("month"))


def day_of_time(tx: DataFrame) -> DataFrame:
    return tx.select("block_timestamp", epoch_day("block_timestamp").alias("day"))


def day_bounds(tx: DataFrame) -> DataFrame:
    days = daily_activity(tx).select("day").where(F.col("day").isNotNull())
    return days.select("day", date_bound_seconds("day").alias("day_start"))


def line_fields(lines: DataFrame) -> DataFrame:
    fields = split_fields("line")
    return lines.select("line", F.size(fields).alias("num_fields"), fields.alias("fields"))


_MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m')"

READ_TRANSACTIONS_SQL = "SELECT * FROM eth_transactions"
READ_CONTRACTS_SQL = "SELECT * FROM eth_contracts"
READ_BLOCKS_SQL = "SELECT * FROM eth_blocks"
READ_SCAMS_SQL = "SELECT * FROM scam_reports"
READ_MIXED_RECORDS_SQL = """
WITH s AS (SELECT string_split(line, ',') AS f FROM ledger_lines),
r AS (
  SELECT CASE WHEN len(f) = 7 AND regexp_matches(f[4], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN 'transfer'
              WHEN len(f) = 5 AND f[1] <> 'address' THEN 'contract' END AS kind,
         CASE WHEN len(f) = 7 THEN f[3] ELSE f[1] END AS address,
         CASE WHEN len(f) = 7 THEN TRY_CAST(f[4] AS DECIMAL(38,0)) END AS value
  FROM s)
SELECT kind, address, CASE WHEN kind = 'transfer' THEN value END AS value FROM r WHERE kind IS NOT NULL
"""
WRITE_CSV_SQL = """
SELECT miner, sum(size)::BIGINT AS total_size FROM eth_blocks GROUP BY 1
ORDER BY total_size DESC NULLS LAST, miner ASC NULLS LAST LIMIT 10
"""
PROJECT_COLUMNS_SQL = "SELECT to_address, value FROM eth_transactions"
DERIVE_COLUMN_SQL = f"SELECT *, {_MONTH} AS month FROM eth_transactions"
RENAME_COLUMNS_SQL = "SELECT to_address AS address, sum(value) AS total_value FROM eth_transactions GROUP BY 1"
DROP_COLUMNS_SQL = """
WITH g AS (SELECT to_address, sum(gas)::BIGINT AS gas_used FROM eth_transactions GROUP BY 1)
SELECT c.*, g.gas_used FROM eth_contracts c JOIN g ON c.address = g.to_address
"""
FILTER_SELF_TRANSFER_SQL = "SELECT * FROM eth_transactions WHERE from_address = to_address"
DROP_MALFORMED_RECORDS_SQL = """
SELECT line FROM ledger_lines
WHERE (len(string_split(line, ',')) = 7
       AND regexp_matches(string_split(line, ',')[4], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
   OR (len(string_split(line, ',')) = 5 AND string_split(line, ',')[1] <> 'address')
"""
JOIN_CONTRACT_TOTALS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value FROM eth_transactions GROUP BY 1)
SELECT c.*, t.to_address, t.total_value FROM eth_contracts c JOIN t ON c.address = t.to_address
"""
JOIN_CONTRACT_BLOCKS_SQL = "SELECT c.*, b.* FROM eth_contracts c JOIN eth_blocks b ON c.block_number = b.number"
JOIN_SCAM_TRANSACTIONS_SQL = """
SELECT t.*, s."index", s.category, s.status
FROM eth_transactions t JOIN scam_reports s ON t.to_address = s."index"
"""
JOIN_CONTRACT_MEMBERSHIP_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value FROM eth_transactions
           WHERE to_address IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT address FROM eth_contracts WHERE address IS NOT NULL)
SELECT a.address, coalesce(t.total_value, 0)::DECIMAL(38,0) AS total_value
FROM a LEFT JOIN t ON a.address = t.to_address
"""
JOIN_TOP_CONTRACT_METRICS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value, sum(gas)::BIGINT AS total_gas
           FROM eth_transactions GROUP BY 1),
top AS (
  SELECT c.address, c.block_number, c.block_timestamp, t.total_value AS service_value
  FROM eth_contracts c JOIN t ON c.address = t.to_address
  ORDER BY t.total_value DESC NULLS LAST, c.address ASC NULLS LAST, c.block_number ASC NULLS LAST,
           c.block_timestamp ASC NULLS LAST, c.is_erc20 ASC NULLS LAST, c.is_erc721 ASC NULLS LAST
  LIMIT 10)
SELECT t.to_address, t.total_value, t.total_gas, top.address, top.block_number, top.block_timestamp,
       top.service_value
FROM t JOIN top ON t.to_address = top.address
"""
GROUP_COUNT_NON_NULL_SQL = f"SELECT {_MONTH} AS month, count(value) AS value_count FROM eth_transactions GROUP BY 1"
GROUP_REPRESENTATIVE_SQL = f"SELECT {_MONTH} AS month, min(to_address) AS to_address FROM eth_transactions GROUP BY 1"
GROUP_MULTI_MEASURE_SQL = """
SELECT to_address, sum(value) AS total_value, sum(gas)::BIGINT AS total_gas FROM eth_transactions GROUP BY 1
"""
GROUP_MULTI_KEY_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day, to_address,
       sum(value) AS address_value
FROM eth_transactions GROUP BY 1, 2
"""
TABLE_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, CAST(3 AS BIGINT) AS n_columns
FROM (SELECT {_MONTH} AS month FROM eth_transactions GROUP BY 1)
"""
EPOCH_MONTH_SQL = f"SELECT block_timestamp, {_MONTH} AS month FROM eth_transactions"
EPOCH_DAY_SQL = """
SELECT block_timestamp, strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day
FROM eth_transactions
"""
DATE_BOUND_SQL = """
SELECT DISTINCT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       CAST(floor(block_timestamp / 86400) AS BIGINT) * 86400 AS day_start
FROM eth_transactions WHERE block_timestamp IS NOT NULL
"""
SPLIT_FIELDS_SQL = """
SELECT line, CAST(len(string_split(line, ',')) AS INTEGER) AS num_fields, string_split(line, ',') AS fields
FROM ledger_lines
"""
