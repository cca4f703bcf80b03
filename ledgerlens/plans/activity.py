"""Activity over time and per address.

All functions take the transactions DataFrame (``eth_transactions`` schema).
Aggregations run as partial (map-side) plus final hash aggregates, so a hot
address or month is combined inside each task before any shuffle; raw
transfers are never shuffled on an address.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    decimal_digits,
    epoch_day,
    epoch_hour,
    epoch_month,
    epoch_weekday,
    epoch_year,
    mean_as_double,
)
from ledgerlens.functions.time import epoch_day_number
from ledgerlens.operators.ranking import top_k, top_k_per_group
from ledgerlens.operators.roles import IN, OUT, address_roles

WEI_TYPE = "decimal(38,0)"
# 1,000 ether in Wei.
LARGE_TRANSFER_WEI = Decimal(10) ** 21


def _timed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("block_timestamp").isNotNull())


def monthly_activity(tx: DataFrame) -> DataFrame:
    """Per UTC month: all rows and the mean of the non-NULL values as a double.

    NULL times form month NULL.  ``num_transaction`` sums to the input rows.
    """
    return (tx.groupBy(epoch_month("block_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_transaction"),
                 mean_as_double("value").alias("avg_value_monthly")))


def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    return monthly_activity(tx).select("month", "num_transaction")


def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean value per month; zeros count, NULLs do not."""
    return monthly_activity(tx).select("month", "avg_value_monthly")


def value_by_recipient(tx: DataFrame) -> DataFrame:
    """Exact Wei received per recipient; NULL recipients form one group."""
    return tx.groupBy("to_address").agg(F.sum("value").alias("total_value"))


def daily_activity(tx: DataFrame) -> DataFrame:
    """Per UTC day: plain mean of gas offered, total gas price, total Wei.

    ``total_avg_gas`` is a mean despite its name.  NULL times form day NULL.
    """
    return (tx.groupBy(epoch_day("block_timestamp").alias("day"))
            .agg(mean_as_double("gas").alias("total_avg_gas"),
                 F.sum("gas_price").alias("total_gas_price"),
                 F.sum("value").alias("total_value")))


def daily_recipient_values(tx: DataFrame) -> DataFrame:
    """Wei received per (UTC day, recipient), unsorted."""
    return (tx.groupBy(epoch_day("block_timestamp").alias("day"), "to_address")
            .agg(F.sum("value").alias("address_value")))


def daily_recipient_value(tx: DataFrame) -> DataFrame:
    """Wei received per (UTC day, recipient), largest first.

    A NULL recipient is its own group and self-transfers count as inflow.
    Ordered by value descending (NULLs last), then day and recipient.
    """
    return daily_recipient_values(tx).orderBy(
        F.col("address_value").desc_nulls_last(),
        F.col("day").asc_nulls_last(), F.col("to_address").asc_nulls_last())


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct senders, recipients and addresses in either role per UTC month.

    Two aggregations instead of three distinct counts: first one row per
    (month, address) with its roles, then counts per month.
    """
    roles = address_roles(_timed(tx).withColumn("month", epoch_month("block_timestamp")), "month")
    per_address = (roles.groupBy("month", "address")
                   .agg(F.max((F.col("role") == OUT).cast("int")).alias("sends"),
                        F.max((F.col("role") == IN).cast("int")).alias("receives")))
    return (per_address.groupBy("month")
            .agg(F.sum("sends").cast("bigint").alias("senders"),
                 F.sum("receives").cast("bigint").alias("recipients"),
                 F.count(F.lit(1)).alias("active")))


def address_flow_summary(tx: DataFrame) -> DataFrame:
    """Per address: Wei and transfers received and sent, and the net flow.

    A self-transfer counts in both roles.  The net flows of all addresses
    sum to minus the Wei sent to NULL recipients.
    """
    roles = address_roles(tx, "value")
    is_in = F.col("role") == IN
    is_out = F.col("role") == OUT
    agg = roles.groupBy("address").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("value"))), F.lit(0).cast(WEI_TYPE)).alias("received"),
        F.coalesce(F.sum(F.when(is_out, F.col("value"))), F.lit(0).cast(WEI_TYPE)).alias("sent"),
        F.count_if(is_in).alias("in_count"),
        F.count_if(is_out).alias("out_count"),
    )
    return agg.select("address", "received", "sent",
                      (F.col("received") - F.col("sent")).cast(WEI_TYPE).alias("net"),
                      "in_count", "out_count")


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k senders with the largest Wei sent, NULL totals last."""
    per_sender = tx.groupBy("from_address").agg(
        F.sum("value").alias("total_sent"), F.count(F.lit(1)).alias("num_transfers"))
    return top_k(per_sender, "total_sent", k, ["from_address"])


def monthly_top_recipients(tx: DataFrame, k: int = 10) -> DataFrame:
    """For each UTC month, the k recipients that received the most Wei."""
    per_month = (_timed(tx).where(F.col("to_address").isNotNull())
                 .groupBy(epoch_month("block_timestamp").alias("month"), "to_address")
                 .agg(F.sum("value").alias("total_value")))
    ranked = top_k_per_group(per_month, ["month"], "total_value", k, ["to_address"])
    return ranked.select("month", F.col("rank").cast("int"), "to_address", "total_value")


def large_transfers(tx: DataFrame, threshold_wei: Decimal = LARGE_TRANSFER_WEI) -> DataFrame:
    """Every transfer of at least ``threshold_wei`` Wei, compared exactly."""
    return tx.where(F.col("value") >= F.lit(threshold_wei).cast(WEI_TYPE))


def value_size_histogram(tx: DataFrame) -> DataFrame:
    """Transfers and Wei per (UTC year, number of decimal digits of the value)."""
    rows = tx.where(F.col("value").isNotNull() & F.col("block_timestamp").isNotNull())
    return (rows.groupBy(epoch_year("block_timestamp").alias("year"),
                         decimal_digits("value").alias("digits"))
            .agg(F.count(F.lit(1)).alias("num_transfers"), F.sum("value").alias("total_value")))


def daily_fee_offered(tx: DataFrame) -> DataFrame:
    """Per UTC day: the exact sum of gas offered times gas price, and the rows."""
    fee = F.col("gas").cast("decimal(20,0)") * F.col("gas_price")
    return (_timed(tx).groupBy(epoch_day("block_timestamp").alias("day"))
            .agg(F.sum(fee).cast(WEI_TYPE).alias("fee_offered"),
                 F.count(F.lit(1)).alias("num_transfers")))


def daily_gas_price_median(tx: DataFrame) -> DataFrame:
    """Exact lower median of gas price per UTC day.

    Counts per (day, price) first, so the per-day window sees distinct prices
    only, never every transfer of a day.  The median is the smallest price
    whose running count reaches ceil(n / 2).
    """
    counts = (_timed(tx).groupBy(epoch_day("block_timestamp").alias("day"), "gas_price")
              .agg(F.count(F.lit(1)).alias("c")))
    priced = F.col("gas_price").isNotNull()
    cnt = F.when(priced, F.col("c")).otherwise(F.lit(0))
    running = Window.partitionBy("day").orderBy(F.col("gas_price").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole_day = Window.partitionBy("day")
    with_cum = counts.select("day", "gas_price", priced.alias("priced"),
                             F.sum(cnt).over(running).alias("cum"),
                             F.sum(cnt).over(whole_day).alias("n"))
    half = F.ceil(F.col("n") / F.lit(2))
    return (with_cum.groupBy("day")
            .agg(F.max("n").cast("bigint").alias("n"),
                 F.min(F.when(F.col("priced") & (F.col("cum") >= half), F.col("gas_price")))
                 .alias("median_gas_price")))


def rolling_7day_activity(tx: DataFrame) -> DataFrame:
    """Daily transfers with the trailing seven-day total, on a gap-free calendar.

    The trailing total is computed by sending each day's count to itself and
    the six following days and summing per day, so no window has to see the
    whole series.
    """
    daily = (_timed(tx).groupBy(epoch_day_number("block_timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("num_transfers")))
    calendar = (daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("d")))
    spread = (daily.select(F.explode(F.sequence(F.col("d"), F.col("d") + 6)).alias("d"),
                           "num_transfers")
              .groupBy("d").agg(F.sum("num_transfers").alias("rolling_7d")))
    out = (calendar.join(daily, "d", "left").join(spread, "d", "left"))
    return out.select(
        F.date_format(F.date_from_unix_date("d"), "yyyy-MM-dd").alias("day"),
        F.coalesce("num_transfers", F.lit(0)).cast("bigint").alias("num_transfers"),
        F.coalesce("rolling_7d", F.lit(0)).cast("bigint").alias("rolling_7d"))


def hourly_activity_profile(tx: DataFrame) -> DataFrame:
    """Transfers and Wei per (UTC weekday 1=Monday..7=Sunday, hour 0..23)."""
    return (_timed(tx).groupBy(epoch_weekday("block_timestamp").alias("weekday"),
                               epoch_hour("block_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_transfers"), F.sum("value").alias("total_value")))


def address_first_seen_by_month(tx: DataFrame) -> DataFrame:
    """New addresses per UTC month, by the month of each address's first row."""
    roles = address_roles(_timed(tx), "block_timestamp")
    first = roles.groupBy("address").agg(F.min("block_timestamp").alias("first_ts"))
    return (first.groupBy(epoch_month("first_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_addresses")))


def address_cohort_retention(tx: DataFrame) -> DataFrame:
    """Senders by the month they first sent, and how many send in each later month."""
    active = (_timed(tx).where(F.col("from_address").isNotNull())
              .select("from_address", epoch_month("block_timestamp").alias("active_month"))
              .distinct())
    per_sender = Window.partitionBy("from_address")
    with_cohort = active.withColumn("cohort", F.min("active_month").over(per_sender))
    counts = (with_cohort.groupBy("cohort", "active_month")
              .agg(F.count(F.lit(1)).alias("active_senders")))
    sizes = (counts.where(F.col("active_month") == F.col("cohort"))
             .select("cohort", F.col("active_senders").alias("cohort_size")))
    return counts.join(sizes, "cohort").select(
        "cohort", "active_month", "active_senders", "cohort_size")


def approx_monthly_active_addresses(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct senders and recipients per UTC month."""
    return (_timed(tx).groupBy(epoch_month("block_timestamp").alias("month"))
            .agg(F.approx_count_distinct("from_address", rsd).cast("double").alias("senders_est"),
                 F.approx_count_distinct("to_address", rsd).cast("double").alias("recipients_est")))


def approx_daily_gas_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gas price per UTC day.

    ``percentile_approx`` keeps a bounded quantile summary per group; with the
    default accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = (_timed(tx).groupBy(epoch_day("block_timestamp").alias("day"))
           .agg(F.count("gas_price").alias("n"), q.alias("q")))
    return agg.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_recipients(tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Recipients of at least ``min_share`` of all transfers.

    Spark's frequent-items sketch (bounded to 1 / support counters per task)
    finds a superset of the heavy recipients; their counts are then taken
    exactly in one more pass, joined against that short, bounded candidate
    list.
    """
    support = min_share / 2
    recipients = tx.select("to_address")
    candidates = (recipients.stat.freqItems(["to_address"], support)
                  .select(F.explode("to_address_freqItems").alias("candidate"))
                  .where(F.col("candidate").isNotNull()).distinct())
    marked = recipients.join(F.broadcast(candidates),
                             recipients["to_address"] == candidates["candidate"], "left")
    counts = marked.groupBy("candidate").agg(F.count(F.lit(1)).alias("c"))
    total = F.sum("c").over(Window.partitionBy())
    shares = counts.select("candidate", "c", total.alias("n"))
    return (shares.where(F.col("candidate").isNotNull() & (F.col("c") >= F.col("n") * min_share))
            .select(F.col("candidate").alias("to_address"), F.col("c").alias("est_count"),
                    (F.col("c") / F.col("n")).alias("share_est")))


# What the activity results are, stated in SQL over views named after the
# tables (DuckDB dialect); the tests compare each Spark plan with them.

MONTHLY_ACTIVITY_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       count(*) AS num_transaction,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value_monthly
FROM eth_transactions GROUP BY 1
"""

MONTHLY_TRANSACTION_COUNT_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       count(*) AS num_transaction
FROM eth_transactions GROUP BY 1
"""

MONTHLY_AVERAGE_VALUE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value_monthly
FROM eth_transactions GROUP BY 1
"""

VALUE_BY_RECIPIENT_SQL = """
SELECT to_address, sum(value) AS total_value FROM eth_transactions GROUP BY 1
"""

DAILY_ACTIVITY_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       CAST(sum(gas) AS DOUBLE) / count(gas) AS total_avg_gas,
       sum(gas_price) AS total_gas_price,
       sum(value) AS total_value
FROM eth_transactions GROUP BY 1
"""

DAILY_RECIPIENT_VALUE_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       to_address, sum(value) AS address_value
FROM eth_transactions GROUP BY 1, 2
ORDER BY address_value DESC NULLS LAST, day ASC NULLS LAST, to_address ASC NULLS LAST
"""

MONTHLY_ACTIVE_ADDRESSES_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
         from_address AS address, 1 AS s, 0 AS r
  FROM eth_transactions WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL
  UNION ALL
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m'), to_address, 0, 1
  FROM eth_transactions WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL)
SELECT month,
       count(DISTINCT CASE WHEN s = 1 THEN address END) AS senders,
       count(DISTINCT CASE WHEN r = 1 THEN address END) AS recipients,
       count(DISTINCT address) AS active
FROM r GROUP BY month
"""

ADDRESS_FLOW_SUMMARY_SQL = """
WITH r AS (
  SELECT to_address AS address, value AS vin, NULL::DECIMAL(38,0) AS vout, 1 AS i, 0 AS o
  FROM eth_transactions WHERE to_address IS NOT NULL
  UNION ALL
  SELECT from_address, NULL, value, 0, 1 FROM eth_transactions WHERE from_address IS NOT NULL)
SELECT address,
       coalesce(sum(vin), 0)::DECIMAL(38,0) AS received,
       coalesce(sum(vout), 0)::DECIMAL(38,0) AS sent,
       (coalesce(sum(vin), 0) - coalesce(sum(vout), 0))::DECIMAL(38,0) AS net,
       sum(i)::BIGINT AS in_count, sum(o)::BIGINT AS out_count
FROM r GROUP BY address
"""

TOP_SENDERS_BY_VALUE_SQL = """
SELECT from_address, sum(value) AS total_sent, count(*) AS num_transfers
FROM eth_transactions GROUP BY 1
ORDER BY total_sent DESC NULLS LAST, from_address ASC NULLS LAST LIMIT 10
"""

MONTHLY_TOP_RECIPIENTS_SQL = """
WITH t AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS month,
         to_address, sum(value) AS total_value
  FROM eth_transactions WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month
           ORDER BY total_value DESC NULLS LAST, to_address ASC) AS INTEGER) AS rank,
         to_address, total_value FROM t)
SELECT * FROM r WHERE rank <= 10
"""

LARGE_TRANSFERS_SQL = """
SELECT * FROM eth_transactions WHERE value >= CAST('1000000000000000000000' AS DECIMAL(38,0))
"""

VALUE_SIZE_HISTOGRAM_SQL = """
SELECT CAST(year(make_timestamp(block_timestamp * 1000000)) AS INTEGER) AS year,
       CAST(CASE WHEN value = 0 THEN 0 ELSE length(CAST(abs(value) AS VARCHAR)) END AS INTEGER) AS digits,
       count(*) AS num_transfers, sum(value) AS total_value
FROM eth_transactions WHERE value IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DAILY_FEE_OFFERED_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       CAST(sum(CAST(gas AS DECIMAL(38,0)) * gas_price) AS DECIMAL(38,0)) AS fee_offered,
       count(*) AS num_transfers
FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

DAILY_GAS_PRICE_MEDIAN_SQL = """
WITH t AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day, gas_price
  FROM eth_transactions WHERE block_timestamp IS NOT NULL),
o AS (
  SELECT day, gas_price,
         row_number() OVER (PARTITION BY day ORDER BY gas_price) AS pos,
         count(gas_price) OVER (PARTITION BY day) AS n
  FROM t WHERE gas_price IS NOT NULL)
SELECT d.day, coalesce(max(o.n), 0) AS n,
       max(CASE WHEN o.pos = CAST(ceil(o.n / 2.0) AS BIGINT) THEN o.gas_price END) AS median_gas_price
FROM (SELECT DISTINCT day FROM t) d LEFT JOIN o ON o.day = d.day
GROUP BY d.day
"""

ROLLING_7DAY_ACTIVITY_SQL = """
WITH d AS (
  SELECT CAST(floor(block_timestamp / 86400) AS BIGINT) AS d, count(*) AS c
  FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT range AS d FROM range((SELECT min(d) FROM d), (SELECT max(d) FROM d) + 1))
SELECT strftime(DATE '1970-01-01' + CAST(cal.d AS INTEGER), '%Y-%m-%d') AS day,
       coalesce((SELECT c FROM d WHERE d.d = cal.d), 0) AS num_transfers,
       coalesce((SELECT sum(c) FROM d WHERE d.d BETWEEN cal.d - 6 AND cal.d), 0)::BIGINT AS rolling_7d
FROM cal
"""

HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(make_timestamp(block_timestamp * 1000000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(block_timestamp * 1000000)) AS INTEGER) AS hour,
       count(*) AS num_transfers, sum(value) AS total_value
FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
"""

ADDRESS_FIRST_SEEN_BY_MONTH_SQL = """
WITH r AS (
  SELECT from_address AS address, block_timestamp AS ts FROM eth_transactions
  WHERE from_address IS NOT NULL AND block_timestamp IS NOT NULL
  UNION ALL
  SELECT to_address, block_timestamp FROM eth_transactions
  WHERE to_address IS NOT NULL AND block_timestamp IS NOT NULL),
f AS (SELECT address, min(ts) AS ts FROM r GROUP BY 1)
SELECT strftime(make_timestamp(ts * 1000000), '%Y.%m') AS month, count(*) AS new_addresses
FROM f GROUP BY 1
"""

ADDRESS_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT from_address,
         strftime(make_timestamp(block_timestamp * 1000000), '%Y.%m') AS active_month
  FROM eth_transactions WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL),
c AS (SELECT from_address, min(active_month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, a.active_month, count(*) AS active_senders, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (from_address) JOIN s USING (cohort)
GROUP BY 1, 2
"""

APPROX_HEAVY_RECIPIENTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM eth_transactions),
c AS (SELECT to_address, count(*) AS c FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY 1)
SELECT to_address, c AS est_count, c / n AS share_est FROM c, n WHERE c >= n * 0.01
"""
