"""Who paid whom, over time: early callers of contracts, flows of the best
connected addresses, balances, scam campaigns and the wide transfer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.address import is_hex_address, normalize_address
from ledgerlens.functions.time import epoch_month
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import broadcast_if_bounded, left_lookup
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.fraud import flagged_addresses
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS

WEI = "decimal(38,0)"


def contract_first_callers(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every address that called a contract since its creation, with its first
    call, number of calls and rank among the contract's callers.

    Calls meet the contracts where they are read and are combined per caller
    once.  Ranks come from callers counted per first block, so a contract with
    very many callers is never sorted caller by caller in one task.
    """
    created = contracts.groupBy(F.col("address").alias("contract")).agg(F.min("block_number").alias("creation_block"))
    calls = tx.where("from_address is not null and to_address is not null").select(F.col("to_address").alias("contract"), "from_address", "block_number")
    callers = reliable_checkpoint(
        left_lookup(calls, created, "contract").where("block_number >= creation_block")
        .groupBy("contract", "from_address", "creation_block")
        .agg(F.min("block_number").alias("first_call_block"), F.count(F.lit(1)).alias("num_calls")))
    per_block = callers.groupBy("contract", "first_call_block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("contract").orderBy("first_call_block").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_block.select("contract", "first_call_block",
                             (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).alias("caller_rank"))
    return callers.join(ranks, ["contract", "first_call_block"]).select(
        "contract", "from_address", "creation_block", "first_call_block", "num_calls", "caller_rank")


CONTRACT_FIRST_CALLERS_SQL = """
WITH c AS (SELECT address AS contract, min(block_number) AS creation_block FROM eth_contracts GROUP BY 1),
k AS (SELECT contract, from_address, creation_block, min(t.block_number) AS first_call_block, count(*) AS num_calls
      FROM eth_transactions t JOIN c ON t.to_address = c.contract AND t.block_number >= c.creation_block
      WHERE from_address IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY contract ORDER BY first_call_block) AS caller_rank FROM k
"""


def exchange_flow_by_month(tx: DataFrame, k: int = 10) -> DataFrame:
    """Monthly Wei into and out of the ``k`` addresses with the most
    counterparts, and the net flow."""
    paid = tx.where("from_address <> to_address").select("from_address", "to_address").distinct()
    both = paid.select(F.explode(F.array(F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other")),
                                         F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other")))).alias("p"))
    counted = both.select("p.*").distinct().groupBy("address").agg(F.count(F.lit(1)).alias("counterparts"))
    chosen = F.broadcast(reliable_checkpoint(top_k(counted, "counterparts", k, ["address"])))  # k rows
    zero = F.lit(0).cast(WEI)
    month = epoch_month("block_timestamp").alias("month")
    moves = (tx.select(F.col("to_address").alias("address"), month, F.col("value").alias("came"), zero.alias("went"))
             .unionByName(tx.select(F.col("from_address").alias("address"), month, zero.alias("came"), F.col("value").alias("went"))))
    sums = [F.coalesce(F.sum(c), zero).cast(WEI).alias(n) for c, n in (("came", "inflow"), ("went", "outflow"))]
    return (moves.join(chosen, "address").groupBy("address", "month", "counterparts").agg(*sums)
            .withColumn("net", (F.col("inflow") - F.col("outflow")).cast(WEI)))


EXCHANGE_FLOW_BY_MONTH_SQL = """
WITH p AS (SELECT from_address AS address, to_address AS other FROM eth_transactions WHERE from_address <> to_address
           UNION SELECT to_address, from_address FROM eth_transactions WHERE from_address <> to_address),
k AS (SELECT address, count(*) AS counterparts FROM p GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10),
m AS (SELECT to_address AS address, block_timestamp, value AS came, 0 AS went FROM eth_transactions
      UNION ALL SELECT from_address, block_timestamp, 0, value FROM eth_transactions)
SELECT address, strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month, counterparts,
       CAST(coalesce(sum(came), 0) AS DECIMAL(38,0)) AS inflow, CAST(coalesce(sum(went), 0) AS DECIMAL(38,0)) AS outflow,
       CAST(coalesce(sum(came), 0) - coalesce(sum(went), 0) AS DECIMAL(38,0)) AS net
FROM m JOIN k USING (address) GROUP BY ALL
"""


def month_end_balances(tx: DataFrame) -> DataFrame:
    """Each address's change and balance at the end of every month in which it
    sent or received a transfer; re-exported rows count once."""
    once = tx.where("block_timestamp is not null").select(*TRANSACTION_COLUMNS).distinct()
    sides = F.explode(F.array(F.struct(F.col("to_address").alias("address"), F.col("value").alias("v")),
                              F.struct(F.col("from_address").alias("address"), (-F.col("value")).cast(WEI).alias("v"))))
    moves = once.select(epoch_month("block_timestamp").alias("month"), sides.alias("s")).where("s.address is not null")
    months = (moves.groupBy(F.col("s.address").alias("address"), "month")
              .agg(F.coalesce(F.sum("s.v"), F.lit(0)).cast(WEI).alias("change")))
    so_far = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum("change").over(so_far).cast(WEI))


MONTH_END_BALANCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM eth_transactions WHERE block_timestamp IS NOT NULL),
s AS (SELECT to_address AS address, block_timestamp, value AS v FROM d UNION ALL SELECT from_address, block_timestamp, -value FROM d),
m AS (SELECT address, strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
             CAST(coalesce(sum(v), 0) AS DECIMAL(38,0)) AS change FROM s WHERE address IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(change) OVER (PARTITION BY address ORDER BY month) AS DECIMAL(38,0)) AS balance FROM m
"""


def scam_campaigns(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Reports that share an address or a site name, directly or through
    others, as campaigns with what each took."""
    reports = reliable_checkpoint(scams.where("id is not null").select(
        "id", normalize_address("index").alias("index"), normalize_address("name").alias("name")).distinct())
    links = None
    for column in ("index", "name"):
        named = reports.where(F.col(column) != "")
        first = named.groupBy(column).agg(F.min("id").alias("dst"))
        part = named.join(first, column).select(F.col("id").alias("src"), "dst")
        links = part if links is None else links.unionByName(part)
    groups = reliable_checkpoint(connected_components(reports.select(F.col("id").alias("node")).distinct(), links.distinct()))
    joined = groups.select(F.col("node").alias("id"), F.col("component").alias("campaign"))
    addresses = reliable_checkpoint(reports.where(is_hex_address("index")).join(joined, "id")
                                    .select("campaign", F.col("index").alias("to_address")).distinct())
    paid = tx.join(broadcast_if_bounded(addresses), "to_address").groupBy("campaign").agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("from_address").alias("victims"),
        F.sum("value").cast(WEI).alias("total_value"))
    listed = addresses.groupBy("campaign").agg(F.count(F.lit(1)).alias("addresses"))
    return (joined.groupBy("campaign").agg(F.count(F.lit(1)).alias("reports")).join(listed, "campaign", "left")
            .join(paid, "campaign", "left").fillna(0, ["addresses", "payments", "victims"])
            .select("campaign", "reports", "addresses", "payments", "victims", "total_value"))


def enriched_transfers(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Every transfer with its month, miner, kind of recipient, whether either
    side was reported as a scam, and the fee offered.

    Each lookup has one row per key, so no transfer is lost or multiplied.
    """
    miners = broadcast_if_bounded(blocks.groupBy(F.col("number").alias("block_number")).agg(F.min("miner").alias("miner")))
    kind = F.when(F.max("is_erc20"), "erc20").when(F.max("is_erc721"), "erc721").otherwise("contract")
    kinds = contracts.where("address is not null").groupBy(F.col("address").alias("to_address")).agg(kind.alias("kind"))
    flagged = flagged_addresses(scams).select("address").distinct()
    reported = {c: flagged.select(F.col("address").alias(c), F.lit(True).alias(f"_{c}"))
                for c in ("from_address", "to_address")}
    wide = left_lookup(tx.join(miners, "block_number", "left"), kinds, "to_address")
    for column, table in reported.items():
        wide = left_lookup(wide, table, column)
    fee = (F.col("gas").cast("decimal(19,0)") * F.col("gas_price")).cast(WEI)
    return wide.select(
        *TRANSACTION_COLUMNS, epoch_month("block_timestamp").alias("month"), "miner",
        F.when(F.col("to_address").isNull(), "creation").otherwise(F.coalesce("kind", F.lit("account"))).alias("recipient_type"),
        F.coalesce("_from_address", F.lit(False)).alias("from_reported"),
        F.coalesce("_to_address", F.lit(False)).alias("to_reported"), fee.alias("fee_offered"))


ENRICHED_TRANSFERS_SQL = """
WITH b AS (SELECT number, min(miner) AS miner FROM eth_blocks GROUP BY 1),
k AS (SELECT address, CASE WHEN bool_or(is_erc20) THEN 'erc20' WHEN bool_or(is_erc721) THEN 'erc721' ELSE 'contract' END AS kind
      FROM eth_contracts GROUP BY 1),
f AS (SELECT DISTINCT lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')) AS address FROM scam_reports)
SELECT t.*, strftime(make_timestamp(t.block_timestamp * 1000000), '%Y.%m') AS month, b.miner,
       CASE WHEN t.to_address IS NULL THEN 'creation' ELSE coalesce(k.kind, 'account') END AS recipient_type,
       EXISTS (FROM f WHERE f.address = t.from_address) AS from_reported, EXISTS (FROM f WHERE f.address = t.to_address) AS to_reported,
       CAST(CAST(t.gas AS HUGEINT) * CAST(t.gas_price AS HUGEINT) AS DECIMAL(38,0)) AS fee_offered
FROM eth_transactions t LEFT JOIN b ON b.number = t.block_number LEFT JOIN k ON k.address = t.to_address
"""


def save_by_month(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Save ``df`` at ``path`` as the catalog table ``table_name``, partitioned
    by its column ``month``, and return the table.

    Spark sizes the files by the data: busy months are split over many writers
    and quiet ones share one.  The catalog keeps the month as text, which a
    reader of the bare files would take for a number.
    """
    (df.hint("rebalance", "month").write.partitionBy("month").option("path", path)
     .mode("errorifexists").saveAsTable(table_name))
    return df.sparkSession.table(table_name).select(df.columns)
