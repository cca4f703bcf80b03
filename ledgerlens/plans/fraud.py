"""Scam traffic and wash trading.

The scam watch list is small (bounded by the number of reports, not by the
ledger), so it is broadcast after a size check and the transfers are
filtered map-side: no transfer is shuffled to meet it.  Per-address results
aggregate partially before any shuffle, so a hot address is combined inside
each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import epoch_month
from ledgerlens.functions.address import LOWER_HEX_ADDRESS_PATTERN, normalize_address
from ledgerlens.operators.joins import broadcast_if_bounded
from ledgerlens.operators.ranking import sort_descending
from ledgerlens.operators.roles import IN, OUT, address_roles

WEI_TYPE = "decimal(38,0)"


# ---------------------------------------------------------------- watch list

def flagged_reports(scams: DataFrame) -> DataFrame:
    """Report rows whose index, trimmed and lower-cased, is a ledger address:
    columns ``address, id, category, status``."""
    norm = normalize_address("index")
    return (scams.select(norm.alias("address"), "id", "category", "status")
            .where(F.col("address").rlike(LOWER_HEX_ADDRESS_PATTERN)))


def flagged_categories(scams: DataFrame) -> DataFrame:
    """Distinct (address, category) pairs of flagged ledger addresses."""
    return flagged_reports(scams).select("address", "category").distinct()


def flagged_addresses(scams: DataFrame) -> DataFrame:
    """Distinct flagged ledger addresses."""
    return flagged_reports(scams).select("address").distinct()


def scam_watchlist(scams: DataFrame) -> DataFrame:
    """Distinct (address, category, status) of the normalised watch list with
    the number of distinct reports; rows whose index is not a ledger address
    (other coins, typos) are rejected, see :func:`watchlist_rejects`."""
    return (flagged_reports(scams).groupBy("address", "category", "status")
            .agg(F.count_distinct("id").alias("reports")))


def watchlist_rejects(scams: DataFrame) -> DataFrame:
    """Report rows rejected by :func:`scam_watchlist`, with their count."""
    norm = normalize_address("index")
    bad = F.coalesce(~norm.rlike(LOWER_HEX_ADDRESS_PATTERN), F.lit(True))
    return scams.where(bad).agg(F.count(F.lit(1)).alias("rejected_rows"))


# ------------------------------------------------------- as-reported scam totals

def join_scam_transactions(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Every report row joined to every transfer whose recipient equals its
    raw ``index`` (case-sensitive, untrimmed): a padded or mixed-case index
    matches nothing and an address on several rows counts once per row."""
    watch = broadcast_if_bounded(scams.select("index", "category", "status")
                                 .where(F.col("index").isNotNull()))
    return tx.join(watch, tx["to_address"] == watch["index"], "inner")


def scam_gas_by_category(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Gas offered (not Wei) to reported addresses per (category, status), as
    the watch list measures it, with the count of non-NULL gas values."""
    joined = join_scam_transactions(tx.select("to_address", "gas"), scams)
    return (joined.groupBy("category", "status")
            .agg(F.sum("gas").alias("total_gas"), F.count("gas").alias("gas_count")))


def scam_value_by_category(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Wei and transfers sent to reported addresses per (category, status);
    several reports of one (index, category, status) count once."""
    triples = scams.select("index", "category", "status").where(F.col("index").isNotNull()).distinct()
    joined = join_scam_transactions(tx.select("to_address", "value"), triples)
    return (joined.groupBy("category", "status")
            .agg(F.sum("value").alias("total_value"),
                 F.count(F.lit(1)).alias("num_transactions")))


# ------------------------------------------------------ normalised scam traffic

def _flag_join(tx: DataFrame, flagged: DataFrame, tx_col: str, how: str = "inner") -> DataFrame:
    small = broadcast_if_bounded(flagged)
    return tx.join(small, tx[tx_col] == small["address"], how)


def scam_activity_by_month(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Monthly transfers, Wei and distinct senders to flagged addresses, per
    category; a transfer counts once under each category of its recipient."""
    timed = tx.where(F.col("block_timestamp").isNotNull()).select(
        "from_address", "to_address", "value", "block_timestamp")
    joined = _flag_join(timed, flagged_categories(scams), "to_address")
    return (joined.groupBy(epoch_month("block_timestamp").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("num_transfers"),
                 F.sum("value").alias("total_value"),
                 F.count_distinct("from_address").alias("victims")))


def scam_victims(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Every sender that paid a flagged address: payments, Wei paid and the
    sorted categories of the flagged addresses it paid.

    Each flagged address carries its (at most a handful of) categories as one
    sorted array, so a transfer joins one row and is never counted twice.
    """
    per_address = (flagged_categories(scams).groupBy("address")
                   .agg(F.array_sort(F.collect_set("category")).alias("cats")))
    joined = _flag_join(tx.select("from_address", "to_address", "value"), per_address, "to_address")
    agg = joined.groupBy("from_address").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("value").alias("total_paid"),
        F.collect_set("cats").alias("cat_sets"))
    return agg.select("from_address", "payments", "total_paid",
                      F.array_sort(F.array_distinct(F.flatten("cat_sets"))).alias("categories"))


def scam_address_lifetime(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per flagged address with traffic: first and last incoming time, and
    transfers and Wei in and out (a self-transfer counts both ways)."""
    roles = address_roles(tx, "value", "block_timestamp")
    joined = _flag_join(roles, flagged_addresses(scams), "address", "left_semi")
    is_in = F.col("role") == IN
    is_out = F.col("role") == OUT
    zero = F.lit(0).cast(WEI_TYPE)
    return joined.groupBy("address").agg(
        F.min(F.when(is_in, F.col("block_timestamp"))).alias("first_in"),
        F.max(F.when(is_in, F.col("block_timestamp"))).alias("last_in"),
        F.count_if(is_in).alias("num_in"),
        F.coalesce(F.sum(F.when(is_in, F.col("value"))), zero).alias("total_in"),
        F.count_if(is_out).alias("num_out"),
        F.coalesce(F.sum(F.when(is_out, F.col("value"))), zero).alias("total_out"))


def scam_outflow_destinations(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Transfers and Wei from each flagged address to each recipient."""
    out = tx.where(F.col("to_address").isNotNull()).select("from_address", "to_address", "value")
    joined = _flag_join(out, flagged_addresses(scams), "from_address", "left_semi")
    return (joined.groupBy("from_address", "to_address")
            .agg(F.count(F.lit(1)).alias("num_transfers"), F.sum("value").alias("total_value")))


# ------------------------------------------------------------- wash trading

def filter_self_transfer(tx: DataFrame) -> DataFrame:
    """Transfers whose sender equals the recipient; NULL never matches."""
    return tx.where(F.col("from_address") == F.col("to_address"))


def self_transfers(tx: DataFrame) -> DataFrame:
    """Every address paying itself: Wei, count of non-NULL values and the
    earliest UTC month, sorted by count descending then address."""
    own = filter_self_transfer(tx)
    agg = own.groupBy("from_address").agg(
        F.sum("value").alias("total_trade_value"),
        F.count("value").alias("num_of_transactions"),
        F.min("block_timestamp").alias("first_ts"))
    out = agg.select("from_address", F.col("from_address").alias("to_address"),
                     "total_trade_value", "num_of_transactions",
                     epoch_month("first_ts").alias("month"))
    return sort_descending(out, "num_of_transactions", ["from_address"])


def wash_trading_by_month(tx: DataFrame) -> DataFrame:
    """Self-transfers per UTC month: rows, distinct addresses and Wei."""
    own = filter_self_transfer(tx).where(F.col("block_timestamp").isNotNull())
    return (own.groupBy(epoch_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("self_transfers"),
                 F.count_distinct("from_address").alias("addresses"),
                 F.sum("value").alias("total_value")))


def reciprocal_transfer_pairs(tx: DataFrame) -> DataFrame:
    """Unordered address pairs that pay each other both ways, with rows and
    Wei in each direction.

    One aggregation keyed by the ordered pair (least, greatest): each
    transfer lands on its pair with a direction flag, so no self-join of
    the transfer graph is needed.
    """
    edges = tx.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
                     & (F.col("from_address") != F.col("to_address")))
    a = F.least("from_address", "to_address")
    b = F.greatest("from_address", "to_address")
    forward = F.col("from_address") < F.col("to_address")
    keyed = edges.select(a.alias("address_a"), b.alias("address_b"), forward.alias("fwd"), "value")
    agg = keyed.groupBy("address_a", "address_b").agg(
        F.count_if(F.col("fwd")).alias("a_to_b_count"),
        F.count_if(~F.col("fwd")).alias("b_to_a_count"),
        F.sum(F.when(F.col("fwd"), F.col("value"))).alias("a_to_b_value"),
        F.sum(F.when(~F.col("fwd"), F.col("value"))).alias("b_to_a_value"))
    return agg.where((F.col("a_to_b_count") > 0) & (F.col("b_to_a_count") > 0))


_FLAGGED_CTE = """
flagged AS (
  SELECT DISTINCT lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')) AS address, category
  FROM scam_reports
  WHERE regexp_matches(lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')), '^0x[0-9a-f]{40}$'))
"""

SCAM_WATCHLIST_SQL = """
WITH f AS (
  SELECT lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')) AS address, id, category, status
  FROM scam_reports)
SELECT address, category, status, count(DISTINCT id) AS reports FROM f
WHERE regexp_matches(address, '^0x[0-9a-f]{40}$')
GROUP BY 1, 2, 3
"""

WATCHLIST_REJECTS_SQL = """
SELECT count(*) AS rejected_rows FROM scam_reports
WHERE NOT coalesce(regexp_matches(lower(regexp_replace("index", '^\\s+|\\s+$', '', 'g')),
                                  '^0x[0-9a-f]{40}$'), false)
"""

SCAM_GAS_BY_CATEGORY_SQL = """
SELECT s.category, s.status, sum(t.gas)::BIGINT AS total_gas, count(t.gas) AS gas_count
FROM scam_reports s JOIN eth_transactions t ON s."index" = t.to_address
GROUP BY 1, 2
"""

SCAM_VALUE_BY_CATEGORY_SQL = """
WITH s AS (SELECT DISTINCT "index", category, status FROM scam_reports)
SELECT s.category, s.status, sum(t.value) AS total_value, count(*) AS num_transactions
FROM s JOIN eth_transactions t ON s."index" = t.to_address
GROUP BY 1, 2
"""

SCAM_ACTIVITY_BY_MONTH_SQL = "WITH " + _FLAGGED_CTE + """
SELECT strftime(make_timestamp(t.block_timestamp * 1000000), '%Y.%m') AS month, f.category,
       count(*) AS num_transfers, sum(t.value) AS total_value,
       count(DISTINCT t.from_address) AS victims
FROM eth_transactions t JOIN flagged f ON t.to_address = f.address
WHERE t.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

SCAM_VICTIMS_SQL = "WITH " + _FLAGGED_CTE + """,
addr AS (SELECT DISTINCT address FROM flagged),
p AS (SELECT t.from_address, count(*) AS payments, sum(t.value) AS total_paid
      FROM eth_transactions t JOIN addr a ON t.to_address = a.address GROUP BY 1),
c AS (SELECT t.from_address, list_sort(list(DISTINCT f.category)) AS categories
      FROM eth_transactions t JOIN flagged f ON t.to_address = f.address GROUP BY 1)
SELECT p.from_address, p.payments, p.total_paid, c.categories
FROM p JOIN c ON p.from_address IS NOT DISTINCT FROM c.from_address
"""

SCAM_ADDRESS_LIFETIME_SQL = "WITH " + _FLAGGED_CTE + """,
addr AS (SELECT DISTINCT address FROM flagged),
r AS (
  SELECT to_address AS address, 1 AS i, value, block_timestamp FROM eth_transactions
  UNION ALL
  SELECT from_address, 0, value, block_timestamp FROM eth_transactions)
SELECT r.address,
       min(CASE WHEN i = 1 THEN block_timestamp END) AS first_in,
       max(CASE WHEN i = 1 THEN block_timestamp END) AS last_in,
       count(*) FILTER (WHERE i = 1) AS num_in,
       coalesce(sum(CASE WHEN i = 1 THEN value END), 0)::DECIMAL(38,0) AS total_in,
       count(*) FILTER (WHERE i = 0) AS num_out,
       coalesce(sum(CASE WHEN i = 0 THEN value END), 0)::DECIMAL(38,0) AS total_out
FROM r JOIN addr a ON r.address = a.address
GROUP BY 1
"""

SCAM_OUTFLOW_DESTINATIONS_SQL = "WITH " + _FLAGGED_CTE + """,
addr AS (SELECT DISTINCT address FROM flagged)
SELECT t.from_address, t.to_address, count(*) AS num_transfers, sum(t.value) AS total_value
FROM eth_transactions t JOIN addr a ON t.from_address = a.address
WHERE t.to_address IS NOT NULL
GROUP BY 1, 2
"""

SELF_TRANSFERS_SQL = """
SELECT from_address, from_address AS to_address, sum(value) AS total_trade_value,
       count(value) AS num_of_transactions,
       strftime(make_timestamp(min(block_timestamp) * 1000000), '%Y.%m') AS month
FROM eth_transactions WHERE from_address = to_address
GROUP BY from_address
ORDER BY num_of_transactions DESC, from_address ASC
"""

WASH_TRADING_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       count(*) AS self_transfers, count(DISTINCT from_address) AS addresses,
       sum(value) AS total_value
FROM eth_transactions
WHERE from_address = to_address AND block_timestamp IS NOT NULL
GROUP BY 1
"""

RECIPROCAL_TRANSFER_PAIRS_SQL = """
WITH e AS (
  SELECT least(from_address, to_address) AS address_a, greatest(from_address, to_address) AS address_b,
         from_address < to_address AS fwd, value
  FROM eth_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND from_address <> to_address)
SELECT address_a, address_b,
       count(*) FILTER (WHERE fwd) AS a_to_b_count,
       count(*) FILTER (WHERE NOT fwd) AS b_to_a_count,
       sum(CASE WHEN fwd THEN value END) AS a_to_b_value,
       sum(CASE WHEN NOT fwd THEN value END) AS b_to_a_value
FROM e GROUP BY 1, 2
HAVING count(*) FILTER (WHERE fwd) > 0 AND count(*) FILTER (WHERE NOT fwd) > 0
"""
