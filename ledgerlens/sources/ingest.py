"""Loading the exports: validation with quarantine, de-duplication and the
contract registry.

Each load is appended as a new attempt and committed afterwards (see
``ledgerlens.sources.loads``), so a load that stops half-way can simply be
rerun: readers see its newest committed attempt only, nothing is written
twice, nothing is deleted, and other loads stay as they are.  Derived tables
(distinct transfers, the registry) are aggregates over all loads, so the
order and split of loads do not matter.  They are kept in parts by key, and a
load rebuilds only the parts that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerlens.functions import epoch_month, is_hex_address
from ledgerlens.plans.contracts import contract_registry
from ledgerlens.sources import schemas
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS
from ledgerlens.sources.loads import latest_attempts, parts_of_load, read_loads, write_load, write_parts
from ledgerlens.sources.published import publish_view

# Validation rules of a transfer row, in the order they are checked.
REJECT_RULES = [
    "null_block_number",
    "null_from_address",
    "null_block_timestamp",
    "bad_from_address",
    "bad_to_address",
    "negative_amount",
]


def _nonneg(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) >= 0)


def reject_reason(tx: DataFrame) -> Column:
    """The first validation rule a transfer row breaks, NULL for a valid row."""
    checks = [
        F.col("block_number").isNull(),
        F.col("from_address").isNull(),
        F.col("block_timestamp").isNull(),
        ~is_hex_address("from_address"),
        F.col("to_address").isNotNull() & ~is_hex_address("to_address"),
        ~(_nonneg("value") & _nonneg("gas") & _nonneg("gas_price")),
    ]
    reason = None
    for rule, failed in zip(REJECT_RULES, checks):
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(rule)) if reason is None else reason.when(cond, F.lit(rule))
    return reason


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Valid transfer rows with their UTC month, repeats kept."""
    checked = tx.withColumn("_reason", reject_reason(tx))
    return (checked.where(F.col("_reason").isNull())
            .select(*TRANSACTION_COLUMNS, epoch_month("block_timestamp").alias("month")))


def transaction_rejects(tx: DataFrame) -> DataFrame:
    """Invalid transfer rows with the first rule each breaks, repeats kept."""
    checked = tx.withColumn("reason", reject_reason(tx))
    return checked.where(F.col("reason").isNotNull()).select(*TRANSACTION_COLUMNS, "reason")


VALID_SCHEMA = StructType(schemas.TRANSACTIONS.fields + [StructField("month", StringType(), True)])
REJECT_SCHEMA = StructType(schemas.TRANSACTIONS.fields + [StructField("reason", StringType(), True)])


def ingest_transactions(tx: DataFrame, table_dir: str, rejects_dir: str,
                        load_id: str = "full") -> tuple[DataFrame, DataFrame]:
    """Load a transfer export: valid rows into ``table_dir`` partitioned by
    load and UTC month, invalid rows with their reason into ``rejects_dir``.

    Safe to rerun after a stop.  Returns the two tables as read back.
    """
    spark = tx.sparkSession
    write_load(valid_transactions(tx).hint("rebalance", "month"), table_dir, load_id, ["month"])
    return read_ingested(spark, table_dir), load_rejects(tx, rejects_dir, load_id)


def publish_ingested(spark: SparkSession, table_dir: str, name: str) -> None:
    """Show the newest finished attempt of every load to SQL readers as the
    view ``name``, whose months are text."""
    attempts = latest_attempts(spark, table_dir).collect()
    publish_view(spark, name, VALID_SCHEMA,
                 {f"{table_dir.rstrip('/')}/data/load_id={a.load_id}/attempt={a.attempt}": None for a in attempts})


def load_rejects(tx: DataFrame, rejects_dir: str, load_id: str = "full") -> DataFrame:
    """Load only the invalid rows of a transfer export, each with its reason."""
    write_load(transaction_rejects(tx), rejects_dir, load_id)
    return read_rejects(tx.sparkSession, rejects_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed valid rows of every load, with their month."""
    return read_loads(spark, table_dir, VALID_SCHEMA, ["month"]).select(*TRANSACTION_COLUMNS, "month")


def read_rejects(spark: SparkSession, rejects_dir: str) -> DataFrame:
    """Committed rejected rows of every load, with their reason."""
    return read_loads(spark, rejects_dir, REJECT_SCHEMA).select(*TRANSACTION_COLUMNS, "reason")


# ------------------------------------------------------------ de-duplication

def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct transfer row (NULL equal to NULL) with the number
    of copies that arrived; copies sum to the input rows."""
    return tx.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def merge_dedupe(existing: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two de-duplicated tables; copies add up, rows stay distinct."""
    both = existing.select(*TRANSACTION_COLUMNS, "copies").unionByName(
        more.select(*TRANSACTION_COLUMNS, "copies"))
    return both.groupBy(*TRANSACTION_COLUMNS).agg(F.sum("copies").cast("bigint").alias("copies"))


DEDUPED_SCHEMA = StructType(schemas.TRANSACTIONS.fields + [StructField("copies", LongType(), True)])
# Blocks whose transfers make up one part of the distinct table.
PART_BLOCKS = 100_000


def _rebuild_touched(rows: DataFrame, landed_dir: str, table_dir: str, load_id: str, part: Column,
                     build: Callable[[DataFrame], DataFrame], in_order: bool = False) -> None:
    """Land the rows of a load, then build the parts of the derived table anew
    that any attempt of this load has rows in.

    ``part`` is an expression on columns that the landed and the built rows
    share, and ``build`` must never combine rows of different parts; with
    ``in_order`` it returns them in the order of parts.  Loads into one store
    must run one after the other.
    """
    spark = rows.sparkSession
    write_load(rows.withColumn("part", part).hint("rebalance", "part"), landed_dir, load_id, ["part"])
    touched = parts_of_load(spark, landed_dir, load_id, "part")
    landed = read_loads(spark, landed_dir, StructType([*rows.schema.fields, StructField("part", StringType())]), ["part"])
    if touched:
        write_parts(build(landed.where(F.col("part").isin(touched)).select(*rows.columns)), table_dir, part, touched, in_order)


def _dedupe_in_order(tx: DataFrame) -> DataFrame:
    """:func:`dedupe_transactions` in the order of blocks: the shuffle that brings
    copies together also brings the rows of a part together."""
    return dedupe_transactions(tx.repartitionByRange("block_number"))


def load_deduplicated(tx: DataFrame, store_dir: str, load_id: str = "full", part_blocks: int = PART_BLOCKS) -> DataFrame:
    """Land one load of raw transfer rows and bring the distinct-rows table up
    to date.

    ``store_dir/landed`` keeps every load once (rerunning a load supersedes
    its earlier attempt); ``store_dir/distinct`` holds the distinct rows of all
    loads with their copies, in parts of ``part_blocks`` blocks, of which only
    those with rows of this load are rebuilt.  Returns the distinct table as
    read back.
    """
    base = store_dir.rstrip("/")
    part = F.coalesce(F.floor(F.col("block_number") / part_blocks).cast("string"), F.lit("none"))
    _rebuild_touched(tx.select(*TRANSACTION_COLUMNS), f"{base}/landed", f"{base}/distinct", load_id, part, _dedupe_in_order, in_order=True)
    return read_loads(tx.sparkSession, f"{base}/distinct", DEDUPED_SCHEMA).select(*TRANSACTION_COLUMNS, "copies")


# -------------------------------------------------------------- the registry

REGISTRY_PARTS = 32
REGISTRY_SCHEMA = StructType([
    StructField("address", StringType()), StructField("is_erc20", BooleanType()),
    StructField("is_erc721", BooleanType()), StructField("block_number", LongType()),
    StructField("block_timestamp", StringType()), StructField("listings", LongType())])


def upsert_registry(contracts: DataFrame, store_dir: str, load_id: str = "full", parts: int = REGISTRY_PARTS) -> DataFrame:
    """Merge contract listings into a registry keyed by address.

    The listings of each load are kept once under ``store_dir/listings``
    (re-merging a load supersedes its earlier attempt), and ``store_dir/registry``
    is cut into ``parts`` by address, of which only those that the load lists are
    rebuilt.  Re-merging therefore changes nothing, and merging in any order or
    split gives the same registry.  A store must keep its number of parts.
    Returns the registry as read back.
    """
    base = store_dir.rstrip("/")
    part = F.pmod(F.xxhash64("address"), F.lit(parts)).cast("string")
    _rebuild_touched(contracts.select(*schemas.CONTRACT_COLUMNS), f"{base}/listings", f"{base}/registry", load_id, part, contract_registry)
    return read_loads(contracts.sparkSession, f"{base}/registry", REGISTRY_SCHEMA).select(*[f.name for f in REGISTRY_SCHEMA.fields])


INGEST_TRANSACTIONS_SQL = """
SELECT *, strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month
FROM eth_transactions
WHERE block_number IS NOT NULL AND from_address IS NOT NULL AND block_timestamp IS NOT NULL
  AND regexp_matches(from_address, '^0x[0-9a-fA-F]{40}$')
  AND (to_address IS NULL OR regexp_matches(to_address, '^0x[0-9a-fA-F]{40}$'))
  AND coalesce(value >= 0, true) AND coalesce(gas >= 0, true) AND coalesce(gas_price >= 0, true)
"""

TRANSACTION_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN block_number IS NULL THEN 'null_block_number'
    WHEN from_address IS NULL THEN 'null_from_address'
    WHEN block_timestamp IS NULL THEN 'null_block_timestamp'
    WHEN NOT regexp_matches(from_address, '^0x[0-9a-fA-F]{40}$') THEN 'bad_from_address'
    WHEN to_address IS NOT NULL AND NOT regexp_matches(to_address, '^0x[0-9a-fA-F]{40}$')
      THEN 'bad_to_address'
    WHEN NOT (coalesce(value >= 0, true) AND coalesce(gas >= 0, true)
              AND coalesce(gas_price >= 0, true)) THEN 'negative_amount'
  END AS reason
  FROM eth_transactions) WHERE reason IS NOT NULL
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT block_number, from_address, to_address, value, gas, gas_price, block_timestamp,
       count(*) AS copies
FROM eth_transactions GROUP BY ALL
"""
