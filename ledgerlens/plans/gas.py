"""Gas: monthly gas and gas price, lifetime gas of contracts, creation-block
difficulty, the complexity trend and the value-gas correlation.

``gas`` is the gas *offered* by the sender (a bound on gas used); names such
as ``gas_used`` keep their historical meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import creation_month, epoch_month, mean_as_double
from ledgerlens.operators.ranking import sort_descending, top_k
from ledgerlens.plans.contracts import (
    TOP_CONTRACT_TIES,
    contract_addresses,
    contract_registry,
    join_contract_totals,
    recipient_totals,
)
from ledgerlens.sources.schemas import CONTRACT_COLUMNS


def monthly_gas(tx: DataFrame) -> DataFrame:
    """Per UTC month: the smallest recipient, gas offered, mean and total gas
    price.  NULL times form month NULL."""
    return (tx.groupBy(epoch_month("block_timestamp").alias("month"))
            .agg(F.min("to_address").alias("to_address"),
                 F.sum("gas").alias("gas_used"),
                 mean_as_double("gas_price").alias("avg_gas_price"),
                 F.sum("gas_price").alias("total_gas_price")))


def gas_by_recipient(tx: DataFrame) -> DataFrame:
    """Gas offered per recipient; NULL recipients form one group."""
    return tx.groupBy("to_address").agg(F.sum("gas").alias("gas_used"))


def contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Lifetime gas offered to each contract row that received a transfer;
    a contract listed twice yields one row per listing."""
    joined = join_contract_totals(contracts, gas_by_recipient(tx))
    return joined.select(*CONTRACT_COLUMNS, "gas_used")


def contract_block_difficulty(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Mean creation-block difficulty per (creation time text, block) with the
    smallest contract address of the group.

    Contracts are grouped before meeting the blocks, so the join sees one
    row per group; every row of a group joins the same block, so the mean is
    that block's difficulty.
    """
    groups = (contracts.groupBy("block_timestamp", "block_number")
              .agg(F.min("address").alias("address")))
    joined = groups.join(blocks.select("number", "difficulty"),
                         groups["block_number"] == F.col("number"), "inner")
    return joined.select("block_timestamp", "block_number",
                         F.col("difficulty").cast("double").alias("avg_difficulty"), "address")


def top_contracts_value_and_gas(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The top-k contract rows by Wei received, with Wei and gas side by side.

    One per-recipient aggregate carries both measures, so the transactions
    are scanned and shuffled once and no second join is needed.
    ``service_value`` repeats ``total_value``; no coefficient is computed.
    """
    return top_value_and_gas_from_totals(contracts_with_totals(tx, contracts), k)


def contracts_with_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract rows joined to the per-recipient Wei and gas aggregate."""
    return join_contract_totals(contracts, recipient_totals(tx))


def contract_gas_from_totals(joined: DataFrame) -> DataFrame:
    """:func:`contract_gas` from :func:`contracts_with_totals` rows."""
    return joined.select(*CONTRACT_COLUMNS, F.col("total_gas").alias("gas_used"))


def top_value_and_gas_from_totals(joined: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_contracts_value_and_gas` from :func:`contracts_with_totals` rows."""
    top = top_k(joined.select(*CONTRACT_COLUMNS, "to_address", "total_value", "total_gas"),
                "total_value", k, TOP_CONTRACT_TIES)
    out = top.select("to_address", "total_value", "total_gas", "address", "block_number",
                     "block_timestamp", F.col("total_value").alias("service_value"))
    return sort_descending(out, "service_value", ["address", "block_number"])


def contract_complexity_trend(tx: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per creation month: contracts created, their lifetime gas offered
    (idle contracts count 0) and the mean difficulty of their creation blocks.
    Each address counts once, at its earliest listing."""
    reg = contract_registry(contracts).select("address", "block_number", "block_timestamp")
    gas = gas_by_recipient(tx).where(F.col("to_address").isNotNull())
    with_gas = reg.join(gas, reg["address"] == gas["to_address"], "left")
    with_block = with_gas.join(blocks.select("number", "difficulty"),
                               with_gas["block_number"] == F.col("number"), "left")
    per = with_block.select(creation_month("block_timestamp").alias("month"),
                            F.coalesce("gas_used", F.lit(0)).alias("gas"),
                            F.col("difficulty"))
    agg = per.groupBy("month").agg(
        F.count(F.lit(1)).alias("num_contracts"),
        F.sum("gas").cast("bigint").alias("total_gas"),
        mean_as_double("difficulty").alias("avg_difficulty"))
    return agg.select("month", "num_contracts", "total_gas",
                      (F.col("total_gas").cast("double") / F.col("num_contracts")).alias("avg_gas"),
                      "avg_difficulty")


def contract_value_gas_correlation(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sample Pearson correlation of Wei received and gas offered over the
    distinct contracts that have both, rounded to 6 places.

    Written as covariance over the product of standard deviations with
    ``try_divide``, so a constant column gives NULL rather than an error.
    """
    totals = recipient_totals(tx).where(
        F.col("to_address").isNotNull() & F.col("total_value").isNotNull()
        & F.col("total_gas").isNotNull())
    kept = totals.join(contract_addresses(contracts),
                       totals["to_address"] == F.col("address"), "left_semi")
    v = F.col("total_value").cast("double")
    g = F.col("total_gas").cast("double")
    r = F.try_divide(F.covar_samp(v, g), F.stddev_samp(v) * F.stddev_samp(g))
    return kept.agg(F.count(F.lit(1)).alias("num_contracts"),
                    F.round(F.when(F.count(F.lit(1)) >= 2, r), 6).alias("pearson_r"))


MONTHLY_GAS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       min(to_address) AS to_address, sum(gas)::BIGINT AS gas_used,
       CAST(sum(gas_price) AS DOUBLE) / count(gas_price) AS avg_gas_price,
       sum(gas_price) AS total_gas_price
FROM eth_transactions GROUP BY 1
"""

GAS_BY_RECIPIENT_SQL = """
SELECT to_address, sum(gas)::BIGINT AS gas_used FROM eth_transactions GROUP BY 1
"""

CONTRACT_GAS_SQL = """
WITH g AS (SELECT to_address, sum(gas)::BIGINT AS gas_used FROM eth_transactions GROUP BY 1)
SELECT c.address, c.is_erc20, c.is_erc721, c.block_number, c.block_timestamp, g.gas_used
FROM eth_contracts c JOIN g ON c.address = g.to_address
"""

CONTRACT_BLOCK_DIFFICULTY_SQL = """
SELECT c.block_timestamp, c.block_number, avg(CAST(b.difficulty AS DOUBLE)) AS avg_difficulty,
       min(c.address) AS address
FROM eth_contracts c JOIN eth_blocks b ON c.block_number = b.number
GROUP BY 1, 2
"""

TOP_CONTRACTS_VALUE_AND_GAS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value, sum(gas)::BIGINT AS total_gas
           FROM eth_transactions GROUP BY 1),
top AS (
  SELECT c.address, c.block_number, c.block_timestamp, t.to_address, t.total_value, t.total_gas
  FROM eth_contracts c JOIN t ON c.address = t.to_address
  ORDER BY t.total_value DESC NULLS LAST, c.address ASC NULLS LAST, c.block_number ASC NULLS LAST,
           c.block_timestamp ASC NULLS LAST, c.is_erc20 ASC NULLS LAST, c.is_erc721 ASC NULLS LAST
  LIMIT 10)
SELECT to_address, total_value, total_gas, address, block_number, block_timestamp,
       total_value AS service_value
FROM top ORDER BY service_value DESC NULLS LAST, address ASC NULLS LAST, block_number ASC NULLS LAST
"""

CONTRACT_COMPLEXITY_TREND_SQL = """
WITH m AS (SELECT address, min(block_number) AS block_number FROM eth_contracts
           WHERE address IS NOT NULL GROUP BY 1),
r AS (SELECT c.address, m.block_number,
             min(CASE WHEN c.block_number = m.block_number THEN c.block_timestamp END) AS ts
      FROM eth_contracts c JOIN m USING (address) GROUP BY 1, 2),
g AS (SELECT to_address, sum(gas) AS gas FROM eth_transactions
      WHERE to_address IS NOT NULL GROUP BY 1),
p AS (SELECT strftime(try_strptime(r.ts, '%Y-%m-%d %H:%M:%S UTC'), '%Y.%m') AS month,
             coalesce(g.gas, 0) AS gas, b.difficulty
      FROM r LEFT JOIN g ON r.address = g.to_address
             LEFT JOIN eth_blocks b ON r.block_number = b.number)
SELECT month, count(*) AS num_contracts, sum(gas)::BIGINT AS total_gas,
       CAST(sum(gas) AS DOUBLE) / count(*) AS avg_gas,
       CAST(sum(difficulty) AS DOUBLE) / count(difficulty) AS avg_difficulty
FROM p GROUP BY 1
"""

CONTRACT_VALUE_GAS_CORRELATION_SQL = """
WITH t AS (SELECT to_address, CAST(sum(value) AS DOUBLE) AS v, CAST(sum(gas) AS DOUBLE) AS g
           FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM t WHERE v IS NOT NULL AND g IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts))
SELECT count(*) AS num_contracts,
       round(CASE WHEN count(*) >= 2 AND stddev_samp(v) > 0 AND stddev_samp(g) > 0
                  THEN covar_samp(v, g) / (stddev_samp(v) * stddev_samp(g)) END, 6) AS pearson_r
FROM k
"""
