"""Data quality checks between transfers and blocks.

Transfers and blocks meet on the block number.  A block holds a bounded
number of transfers, so shuffling transfers by block number never piles one
key into a task; at scale, tables bucketed on the block number make these
joins shuffle-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS


def distinct_transfers_per_block(tx: DataFrame) -> DataFrame:
    """Distinct transfer rows (all seven columns, NULL equal to NULL) per block.

    Copies are collapsed map-side before the rows are shuffled on all seven
    columns, so even a group of copies holding a third of all rows never
    reaches one task whole; the count per block is again partially
    aggregated.
    """
    distinct = tx.select(*TRANSACTION_COLUMNS).distinct()
    return distinct.groupBy("block_number").agg(F.count(F.lit(1)).alias("found"))


def block_transaction_count_check(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose reported transaction count differs from the distinct
    transfer rows found for them (0 when none)."""
    found = distinct_transfers_per_block(tx)
    joined = blocks.select("number", F.col("transaction_count").alias("reported")).join(
        found, F.col("number") == found["block_number"], "left")
    out = joined.select("number", "reported", F.coalesce("found", F.lit(0)).cast("bigint").alias("found"))
    return out.where(~F.col("reported").eqNullSafe(F.col("found")))


def orphan_transactions(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transfer rows whose block number is missing from the block table."""
    numbers = blocks.select("number").where(F.col("number").isNotNull())
    return tx.join(numbers, tx["block_number"] == numbers["number"], "left_anti")


def transaction_block_time_mismatch(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transfer rows of a known block whose time is missing or differs from
    the block's time, with the block's time as ``block_time``.

    The distinct times seen in a block are compared first, so whole transfers
    only meet the few times that are wrong.
    """
    times = blocks.select(F.col("number").alias("block_number"), F.col("timestamp").alias("block_time"))
    seen = tx.select("block_number", F.col("block_timestamp").alias("seen")).distinct()
    wrong = seen.join(times, "block_number").where("seen is null or seen <> block_time").select(F.col("block_number").alias("number"), "seen", "block_time")
    same = (F.col("block_number") == F.col("number")) & F.col("block_timestamp").eqNullSafe(F.col("seen"))
    return tx.join(broadcast_if_bounded(reliable_checkpoint(wrong)), same).select(*TRANSACTION_COLUMNS, "block_time")


BLOCK_TRANSACTION_COUNT_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM eth_transactions),
f AS (SELECT block_number, count(*) AS found FROM d GROUP BY 1)
SELECT b.number, b.transaction_count AS reported, coalesce(f.found, 0) AS found
FROM eth_blocks b LEFT JOIN f ON b.number = f.block_number
WHERE b.transaction_count IS DISTINCT FROM coalesce(f.found, 0)
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.* FROM eth_transactions t
WHERE NOT EXISTS (SELECT 1 FROM eth_blocks b WHERE b.number = t.block_number)
"""

TRANSACTION_BLOCK_TIME_MISMATCH_SQL = """
SELECT t.*, b.timestamp AS block_time
FROM eth_transactions t JOIN eth_blocks b ON t.block_number = b.number
WHERE t.block_timestamp IS NULL OR t.block_timestamp <> b.timestamp
"""
