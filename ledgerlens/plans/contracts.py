"""Contracts: top contracts by Wei received, usage, creations and the registry.

Transfers are always aggregated per recipient before they meet the contract
list, so the join sees one row per address instead of every transfer, and a
hot contract (a tenth of all transfers) is combined inside each task.  The
contract list grows with the ledger and is never broadcast blindly; adaptive
execution turns a join into a broadcast once it has measured a small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import creation_month, epoch_month
from ledgerlens.operators.multiset import compare_multisets
from ledgerlens.operators.ranking import top_k
from ledgerlens.sources.schemas import CONTRACT_COLUMNS

WEI_TYPE = "decimal(38,0)"
TOP_CONTRACT_TIES = ["address", "block_number", "block_timestamp", "is_erc20", "is_erc721"]


def recipient_totals(tx: DataFrame) -> DataFrame:
    """One aggregate per recipient shared by the contract analyses: exact Wei
    received, gas offered, rows.  NULL recipients form one group."""
    return tx.groupBy("to_address").agg(
        F.sum("value").alias("total_value"),
        F.sum("gas").alias("total_gas"),
        F.count(F.lit(1)).alias("num_transfers"))


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses as raw text."""
    return contracts.select("address").where(F.col("address").isNotNull()).distinct()


def join_contract_totals(contracts: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join of contract rows to a per-recipient aggregate on
    ``address = to_address``; a contract listed twice yields two rows."""
    return contracts.join(totals, contracts["address"] == totals["to_address"], "inner")


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contract rows that received the most Wei.

    Columns: the five contract columns, ``to_address`` and ``total_value``.
    Ties break on the contract columns ascending, NULLs last.
    """
    totals = value_totals(tx)
    joined = join_contract_totals(contracts, totals)
    return top_k(joined.select(*CONTRACT_COLUMNS, "to_address", "total_value"),
                 "total_value", k, TOP_CONTRACT_TIES)


def value_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("to_address").agg(F.sum("value").alias("total_value"))


def join_contract_membership(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each distinct contract address with the Wei it received, 0 if none."""
    totals = value_totals(tx).where(F.col("to_address").isNotNull())
    joined = contract_addresses(contracts).join(
        totals, F.col("address") == F.col("to_address"), "left")
    return joined.select("address",
                         F.coalesce("total_value", F.lit(0).cast(WEI_TYPE)).alias("total_value"))


def top_distinct_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct contract addresses with the most Wei; idle ones score 0."""
    return top_k(join_contract_membership(tx, contracts), "total_value", k, ["address"])


def reconcile_top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Multiset comparison of the joined top-k rows with the distinct-address top k.

    The first counts a contract listed twice twice and drops idle contracts;
    the second lists each address once and scores idle ones 0.  The rows
    show where the two definitions disagree.
    """
    left = top_contracts_by_value(tx, contracts, k).select("address", "total_value")
    right = top_distinct_contracts(tx, contracts, k).select("address", "total_value")
    return compare_multisets(left, right, ["address", "total_value"])


def join_top_contract_metrics(totals: DataFrame, top: DataFrame) -> DataFrame:
    """Join a per-recipient aggregate to a top-k contract list on
    ``to_address = address``; the top-k side holds at most k rows and is
    broadcast."""
    return totals.join(F.broadcast(top), totals["to_address"] == top["address"], "inner")


def gas_guzzlers(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct contracts offered the most gas by transfers sent to them.

    Listings and transfers are combined in one aggregation by address, which
    needs no join and so neither a broadcast nor a sort of either side.
    """
    sent = tx.select(F.col("to_address").alias("address"), "gas", F.lit(True).alias("paid"), F.lit(None).cast("boolean").alias("listed"))
    listings = contracts.select("address", F.lit(None).cast("bigint").alias("gas"), F.lit(None).cast("boolean").alias("paid"), F.lit(True).alias("listed"))
    totals = (sent.unionByName(listings).where(F.col("address").isNotNull()).groupBy("address")
              .agg(F.sum("gas").alias("gas_used"), F.count("paid").alias("num_transfers"), F.count("listed").alias("listings")))
    return top_k(totals.where("num_transfers > 0 and listings > 0").select("address", "gas_used", "num_transfers"),
                 "gas_used", k, ["address"])


def contract_flags(contracts: DataFrame) -> DataFrame:
    """Per distinct address: whether any listing marks it ERC20 or ERC721."""
    return contracts.groupBy("address").agg(
        F.bool_or(F.coalesce("is_erc20", F.lit(False))).alias("erc20"),
        F.bool_or(F.coalesce("is_erc721", F.lit(False))).alias("erc721"))


def contract_usage_by_token_type(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly transfers and Wei to ERC20 tokens, ERC721 tokens, other
    contracts, plain accounts and contract creations.

    Transfers are summed per (month, recipient) first, so only one row per
    recipient and month meets the contract flags.
    """
    per_recipient = (tx.where(F.col("block_timestamp").isNotNull())
                     .groupBy(epoch_month("block_timestamp").alias("month"), "to_address")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v")))
    flags = contract_flags(contracts)
    joined = per_recipient.join(flags, per_recipient["to_address"] == flags["address"], "left")
    token_type = (F.when(F.col("to_address").isNull(), "creation")
                  .when(F.col("erc20"), "erc20")
                  .when(F.col("erc721"), "erc721")
                  .when(F.col("address").isNotNull(), "contract")
                  .otherwise("account"))
    return (joined.groupBy("month", token_type.alias("token_type"))
            .agg(F.sum("n").cast("bigint").alias("num_transfers"),
                 F.sum("v").cast(WEI_TYPE).alias("total_value")))


def contract_registry(contracts: DataFrame) -> DataFrame:
    """One row per distinct address: earliest creation and combined flags.

    ``block_number`` is the lowest block of the address and
    ``block_timestamp`` the smallest text among its rows at that block; a
    flag is true if any listing says true, else false if any says false,
    else NULL; ``listings`` counts the rows.  The aggregate is associative,
    so merging listings in any order or split gives the same registry.
    """
    first = F.min(F.struct("block_number", "block_timestamp"))
    agg = contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.max("is_erc20").alias("is_erc20"),
        F.max("is_erc721").alias("is_erc721"),
        first.alias("first"),
        F.count(F.lit(1)).alias("listings"))
    return agg.select("address", "is_erc20", "is_erc721",
                      F.col("first.block_number").alias("block_number"),
                      F.col("first.block_timestamp").alias("block_timestamp"), "listings")


def contract_creations_by_month(contracts: DataFrame) -> DataFrame:
    """Contracts created per month, counting each address once at its
    earliest listing, with how many are ERC20 and ERC721 tokens."""
    reg = contract_registry(contracts)
    return (reg.groupBy(creation_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count_if(F.col("is_erc20")).alias("erc20"),
                 F.count_if(F.col("is_erc721")).alias("erc721")))


def idle_contracts(contracts: DataFrame, tx: DataFrame) -> DataFrame:
    """Distinct contract addresses that never received a transfer, with their
    lowest block.  Recipients are de-duplicated before the anti join, so a hot
    recipient is not shuffled row by row."""
    firsts = (contracts.where(F.col("address").isNotNull())
              .groupBy("address").agg(F.min("block_number").alias("block_number")))
    recipients = tx.select("to_address").where(F.col("to_address").isNotNull()).distinct()
    return firsts.join(recipients, firsts["address"] == recipients["to_address"], "left_anti")


def approx_distinct_contract_callers(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct senders per contract that received transfers.

    Counted in two aggregation levels: distinct (recipient, sender) pairs
    first, shuffled on both columns so even a contract called by a third of
    all senders spreads over many tasks, then a count per recipient.  A
    listing is a pair without sender, so the contracts are told apart in the
    same count and no join is needed.  The estimate is exact, which costs less
    than sketching every recipient.
    """
    calls = tx.where(F.col("from_address").isNotNull()).select(F.col("to_address").alias("address"), "from_address")
    listings = contracts.select("address", F.lit(None).cast("string").alias("from_address"))
    pairs = calls.unionByName(listings).where(F.col("address").isNotNull()).distinct()
    counted = pairs.groupBy("address").agg(F.count("from_address").alias("callers"), F.count(F.lit(1)).alias("pairs"))
    return counted.where("callers > 0 and pairs > callers").select("address", F.col("callers").cast("double").alias("callers_est"))


TOP_CONTRACTS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value FROM eth_transactions GROUP BY 1)
SELECT c.address, c.is_erc20, c.is_erc721, c.block_number, c.block_timestamp,
       t.to_address, t.total_value
FROM eth_contracts c JOIN t ON c.address = t.to_address
ORDER BY t.total_value DESC NULLS LAST, c.address ASC NULLS LAST, c.block_number ASC NULLS LAST,
         c.block_timestamp ASC NULLS LAST, c.is_erc20 ASC NULLS LAST, c.is_erc721 ASC NULLS LAST
LIMIT 10
"""

TOP_DISTINCT_CONTRACTS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value FROM eth_transactions
           WHERE to_address IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT address FROM eth_contracts WHERE address IS NOT NULL)
SELECT a.address, coalesce(t.total_value, 0)::DECIMAL(38,0) AS total_value
FROM a LEFT JOIN t ON a.address = t.to_address
ORDER BY total_value DESC, address ASC LIMIT 10
"""

RECONCILE_TOP_CONTRACTS_SQL = """
WITH t AS (SELECT to_address, sum(value) AS total_value FROM eth_transactions GROUP BY 1),
l AS (
  SELECT c.address, t.total_value
  FROM eth_contracts c JOIN t ON c.address = t.to_address
  ORDER BY t.total_value DESC NULLS LAST, c.address ASC NULLS LAST, c.block_number ASC NULLS LAST,
           c.block_timestamp ASC NULLS LAST, c.is_erc20 ASC NULLS LAST, c.is_erc721 ASC NULLS LAST
  LIMIT 10),
a AS (SELECT DISTINCT address FROM eth_contracts WHERE address IS NOT NULL),
r AS (
  SELECT a.address, coalesce(t.total_value, 0)::DECIMAL(38,0) AS total_value
  FROM a LEFT JOIN t ON a.address = t.to_address
  ORDER BY total_value DESC, address ASC LIMIT 10),
lc AS (SELECT address, total_value, count(*) AS n FROM l GROUP BY 1, 2),
rc AS (SELECT address, total_value, count(*) AS n FROM r GROUP BY 1, 2)
SELECT coalesce(lc.address, rc.address) AS address,
       coalesce(lc.total_value, rc.total_value) AS total_value,
       coalesce(lc.n, 0) AS left_count, coalesce(rc.n, 0) AS right_count
FROM lc FULL JOIN rc ON lc.address IS NOT DISTINCT FROM rc.address
                    AND lc.total_value IS NOT DISTINCT FROM rc.total_value
"""

GAS_GUZZLERS_SQL = """
WITH t AS (SELECT to_address, sum(gas) AS gas_used, count(*) AS num_transfers
           FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1)
SELECT t.to_address AS address, t.gas_used::BIGINT AS gas_used, t.num_transfers
FROM t WHERE t.to_address IN (SELECT address FROM eth_contracts)
ORDER BY gas_used DESC NULLS LAST, address ASC LIMIT 10
"""

CONTRACT_USAGE_BY_TOKEN_TYPE_SQL = """
WITH f AS (SELECT address, bool_or(coalesce(is_erc20, false)) AS erc20,
                  bool_or(coalesce(is_erc721, false)) AS erc721
           FROM eth_contracts GROUP BY 1)
SELECT strftime(make_timestamp(t.block_timestamp * 1000000), '%Y.%m') AS month,
       CASE WHEN t.to_address IS NULL THEN 'creation' WHEN f.erc20 THEN 'erc20'
            WHEN f.erc721 THEN 'erc721' WHEN f.address IS NOT NULL THEN 'contract'
            ELSE 'account' END AS token_type,
       count(*) AS num_transfers, sum(t.value) AS total_value
FROM eth_transactions t LEFT JOIN f ON t.to_address = f.address
WHERE t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

CONTRACT_REGISTRY_SQL = """
WITH m AS (SELECT address, min(block_number) AS block_number FROM eth_contracts
           WHERE address IS NOT NULL GROUP BY 1)
SELECT c.address, bool_or(c.is_erc20) AS is_erc20, bool_or(c.is_erc721) AS is_erc721,
       m.block_number,
       min(CASE WHEN c.block_number = m.block_number THEN c.block_timestamp END) AS block_timestamp,
       count(*) AS listings
FROM eth_contracts c JOIN m USING (address)
GROUP BY c.address, m.block_number
"""

CONTRACT_CREATIONS_BY_MONTH_SQL = """
WITH m AS (SELECT address, min(block_number) AS block_number FROM eth_contracts
           WHERE address IS NOT NULL GROUP BY 1),
r AS (
  SELECT c.address, bool_or(c.is_erc20) AS erc20, bool_or(c.is_erc721) AS erc721,
         min(CASE WHEN c.block_number = m.block_number THEN c.block_timestamp END) AS ts
  FROM eth_contracts c JOIN m USING (address) GROUP BY c.address)
SELECT strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S UTC'), '%Y.%m') AS month,
       count(*) AS contracts,
       count(*) FILTER (WHERE erc20) AS erc20,
       count(*) FILTER (WHERE erc721) AS erc721
FROM r GROUP BY 1
"""

APPROX_DISTINCT_CONTRACT_CALLERS_SQL = """
SELECT to_address AS address, CAST(count(DISTINCT from_address) AS DOUBLE) AS callers_est
FROM eth_transactions
WHERE to_address IN (SELECT address FROM eth_contracts) AND from_address IS NOT NULL
GROUP BY 1
"""

IDLE_CONTRACTS_SQL = """
SELECT address, min(block_number) AS block_number FROM eth_contracts
WHERE address IS NOT NULL
  AND address NOT IN (SELECT to_address FROM eth_transactions WHERE to_address IS NOT NULL)
GROUP BY 1
"""
