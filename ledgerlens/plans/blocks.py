"""Blocks and miners: rankings, monthly shares, concentration, utilisation
and the time between consecutive blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import epoch_day, epoch_month, mean_as_double
from ledgerlens.operators.ranking import top_k

# Block heights per range bucket in block_interval_stats; each window task
# sees at most this many blocks.
HEIGHT_BUCKET = 1 << 16


def block_size_by_miner(blocks: DataFrame) -> DataFrame:
    """Total block size per miner; NULL if every size is NULL."""
    return blocks.groupBy("miner").agg(F.sum("size").alias("total_size"))


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The k miners with the largest total block size (not block count)."""
    return top_k(block_size_by_miner(blocks), "total_size", k, ["miner"])


def _monthly_miner_blocks(blocks: DataFrame) -> DataFrame:
    return (blocks.groupBy(epoch_month("timestamp").alias("month"), "miner")
            .agg(F.count(F.lit(1)).alias("blocks")))


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Blocks per (UTC month, miner) and the miner's share of the month."""
    per = _monthly_miner_blocks(blocks)
    month_total = F.sum("blocks").over(Window.partitionBy("month"))
    return per.select("month", "miner", "blocks",
                      (F.col("blocks").cast("double") / month_total).alias("share"))


def miner_concentration(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks, miners, the leading miner and its share, and the
    Herfindahl index (sum of squared shares)."""
    per = _monthly_miner_blocks(blocks)
    leader = F.min(F.struct((-F.col("blocks")).alias("neg_blocks"), F.col("miner").alias("miner")))
    agg = per.groupBy("month").agg(
        F.sum("blocks").cast("bigint").alias("num_blocks"),
        F.count(F.lit(1)).alias("num_miners"),
        leader.alias("leader"),
        F.sum(F.col("blocks").cast("double") * F.col("blocks").cast("double")).alias("sq"))
    n = F.col("num_blocks").cast("double")
    return agg.select("month", "num_blocks", "num_miners",
                      F.col("leader.miner").alias("top_miner"),
                      ((-F.col("leader.neg_blocks")).cast("double") / n).alias("top_share"),
                      (F.col("sq") / (n * n)).alias("hhi"))


def block_utilization_by_month(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks, mean gas-limit utilisation, mean size and the
    transactions the blocks report."""
    util = F.when(F.col("gas_limit") > 0,
                  F.col("gas_used").cast("double") / F.col("gas_limit").cast("double"))
    return (blocks.groupBy(epoch_month("timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_blocks"),
                 mean_as_double(util).alias("avg_utilization"),
                 mean_as_double("size").alias("avg_size"),
                 F.sum("transaction_count").alias("total_transactions")))


def block_intervals(blocks: DataFrame, bucket: int = HEIGHT_BUCKET) -> DataFrame:
    """Each block with the block of the next lower number present.

    A global ordering would put every block in one task.  Instead blocks are
    cut into ranges of ``bucket`` heights: ``lag`` finds the predecessor
    inside a range, and the first block of a range takes the last block of
    the nearest earlier non-empty range (one row per range).
    """
    b = blocks.select("number", "timestamp",
                      F.floor(F.col("number") / F.lit(bucket)).alias("bucket"))
    inner = Window.partitionBy("bucket").orderBy("number")
    with_prev = b.select("number", "timestamp", "bucket",
                         F.lag("number").over(inner).alias("prev_number"),
                         F.lag("timestamp").over(inner).alias("prev_ts"))
    tails = b.groupBy("bucket").agg(F.max(F.struct("number", "timestamp")).alias("last"))
    prev_tail = tails.select("bucket", F.lag("last").over(Window.orderBy("bucket")).alias("prev_last"))
    joined = with_prev.join(prev_tail, "bucket", "left")
    prev_number = F.coalesce("prev_number", F.col("prev_last.number"))
    prev_ts = F.when(F.col("prev_number").isNotNull(), F.col("prev_ts")).otherwise(
        F.col("prev_last.timestamp"))
    return (joined.select("number", "timestamp", prev_number.alias("prev_number"),
                          prev_ts.alias("prev_timestamp"))
            .where(F.col("prev_number").isNotNull()))


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC day of the later block: count, mean, min and max of the time
    between consecutive blocks present, and the mean height gap."""
    iv = block_intervals(blocks).select(
        "timestamp",
        (F.col("timestamp") - F.col("prev_timestamp")).alias("interval"),
        (F.col("number") - F.col("prev_number")).alias("gap"))
    return (iv.groupBy(epoch_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("intervals"),
                 mean_as_double("interval").alias("avg_interval"),
                 F.min("interval").alias("min_interval"),
                 F.max("interval").alias("max_interval"),
                 mean_as_double("gap").alias("avg_height_gap")))


def miner_fee_revenue(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Per UTC month (of the block) and miner: blocks mined, transfers found
    in them and the fees those transfers offered (gas offered times gas
    price, exact).

    Transfers are summed per block first, so the join with the blocks sees
    one row per block on each side; transfers of unknown blocks are left out.
    """
    fee = F.col("gas").cast("decimal(20,0)") * F.col("gas_price")
    per_block = tx.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum(fee).cast("decimal(38,0)").alias("fee"))
    joined = blocks.select("number", "miner", "timestamp").join(
        per_block, F.col("number") == per_block["block_number"], "left")
    return (joined.groupBy(epoch_month("timestamp").alias("month"), "miner")
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transfers"),
                 F.sum("fee").cast("decimal(38,0)").alias("fees_offered")))


MINER_FEE_REVENUE_SQL = """
WITH p AS (SELECT block_number, count(*) AS n,
                  CAST(sum(CAST(gas AS DECIMAL(38,0)) * gas_price) AS DECIMAL(38,0)) AS fee
           FROM eth_transactions GROUP BY 1)
SELECT strftime(make_timestamp(b.timestamp * 1000000), '%Y.%m') AS month, b.miner,
       count(*) AS blocks, coalesce(sum(p.n), 0)::BIGINT AS transfers,
       CAST(sum(p.fee) AS DECIMAL(38,0)) AS fees_offered
FROM eth_blocks b LEFT JOIN p ON b.number = p.block_number
GROUP BY 1, 2
"""

BLOCK_SIZE_BY_MINER_SQL = """
SELECT miner, sum(size)::BIGINT AS total_size FROM eth_blocks GROUP BY 1
"""

TOP_MINERS_SQL = """
SELECT miner, sum(size)::BIGINT AS total_size FROM eth_blocks GROUP BY 1
ORDER BY total_size DESC NULLS LAST, miner ASC NULLS LAST LIMIT 10
"""

MINER_MONTHLY_SHARE_SQL = """
WITH p AS (SELECT strftime(make_timestamp(timestamp * 1000000), '%Y.%m') AS month, miner,
                  count(*) AS blocks FROM eth_blocks GROUP BY 1, 2)
SELECT month, miner, blocks, blocks / sum(blocks) OVER (PARTITION BY month) AS share FROM p
"""

MINER_CONCENTRATION_SQL = """
WITH p AS (SELECT strftime(make_timestamp(timestamp * 1000000), '%Y.%m') AS month, miner,
                  count(*) AS blocks FROM eth_blocks GROUP BY 1, 2),
m AS (SELECT month, sum(blocks) AS num_blocks, count(*) AS num_miners,
             arg_min(miner, (-blocks, miner)) AS top_miner, max(blocks) AS top_blocks,
             sum(CAST(blocks AS DOUBLE) * blocks) AS sq
      FROM p GROUP BY 1)
SELECT month, num_blocks::BIGINT AS num_blocks, num_miners, top_miner,
       CAST(top_blocks AS DOUBLE) / num_blocks AS top_share,
       sq / (CAST(num_blocks AS DOUBLE) * num_blocks) AS hhi
FROM m
"""

BLOCK_UTILIZATION_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(timestamp * 1000000), '%Y.%m') AS month,
       count(*) AS num_blocks,
       sum(CASE WHEN gas_limit > 0 THEN CAST(gas_used AS DOUBLE) / gas_limit END)
         / count(CASE WHEN gas_limit > 0 THEN 1 END) AS avg_utilization,
       CAST(sum(size) AS DOUBLE) / count(size) AS avg_size,
       sum(transaction_count)::BIGINT AS total_transactions
FROM eth_blocks GROUP BY 1
"""

BLOCK_INTERVAL_STATS_SQL = """
WITH o AS (SELECT number, timestamp, lag(number) OVER (ORDER BY number) AS pn,
                  lag(timestamp) OVER (ORDER BY number) AS pt FROM eth_blocks)
SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') AS day,
       count(*) AS intervals,
       CAST(sum(timestamp - pt) AS DOUBLE) / count(*) AS avg_interval,
       min(timestamp - pt) AS min_interval, max(timestamp - pt) AS max_interval,
       CAST(sum(number - pn) AS DOUBLE) / count(*) AS avg_height_gap
FROM o WHERE pn IS NOT NULL GROUP BY 1
"""
