"""Activity around the three hard forks of 2016 and 2017.

A fork window is a pair of named days, both excluded: rows strictly after
the first day and strictly before the second.  The window is applied to the
raw Unix seconds, so the filter reaches the Parquet scan and skips row
groups, instead of being applied to a derived day text after aggregating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import epoch_day
from ledgerlens.functions.time import SECONDS_PER_DAY, day_bound, instant
from ledgerlens.operators.ranking import top_k
from ledgerlens.plans.activity import daily_activity, daily_recipient_values

WEEK_SECONDS = 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class ForkWindow:
    name: str
    after_day: str      # excluded lower bound, yyyy-MM-dd
    before_day: str     # excluded upper bound, yyyy-MM-dd
    instant: str        # fork block time, UTC, yyyy-MM-dd HH:mm:ss

    @property
    def start_seconds(self) -> int:
        return day_bound(self.after_day) + SECONDS_PER_DAY

    @property
    def end_seconds(self) -> int:
        return day_bound(self.before_day)

    @property
    def instant_seconds(self) -> int:
        return instant(self.instant)


# The three forks: the days around each that are analysed, and the UTC time
# of the fork block.
HOMESTEAD = ForkWindow("homestead", "2016-03-07", "2016-03-21", "2016-03-14 18:49:53")
DAO = ForkWindow("dao", "2016-07-12", "2016-07-28", "2016-07-20 13:20:40")
BYZANTIUM = ForkWindow("byzantium", "2017-10-09", "2017-10-24", "2017-10-16 05:22:11")
FORKS = (HOMESTEAD, DAO, BYZANTIUM)


def filter_day_window(tx: DataFrame, window: ForkWindow) -> DataFrame:
    """Rows whose UTC day lies strictly between the two named days."""
    ts = F.col("block_timestamp")
    return tx.where((ts >= F.lit(window.start_seconds)) & (ts < F.lit(window.end_seconds)))


def fork_activity(tx: DataFrame, window: ForkWindow) -> DataFrame:
    """Daily gas, gas price and Wei totals inside the window."""
    return daily_activity(filter_day_window(tx, window))


def fork_top_recipients(tx: DataFrame, window: ForkWindow, k: int = 10) -> DataFrame:
    """The k (day, recipient) pairs that received the most Wei in the window.

    Gross inflow only: an address may appear on several days and the NULL
    recipient can rank.
    """
    per = daily_recipient_values(filter_day_window(tx, window))
    return top_k(per, "address_value", k, ["day", "to_address"])


def window_recipient_measures(tx: DataFrame, window: ForkWindow) -> DataFrame:
    """Per (day, recipient) in the window: Wei, gas sum and count, gas price
    sum; both fork results derive from it."""
    return (filter_day_window(tx, window)
            .groupBy(epoch_day("block_timestamp").alias("day"), "to_address")
            .agg(F.sum("value").alias("address_value"), F.sum("gas").alias("gas_sum"),
                 F.count("gas").alias("gas_count"), F.sum("gas_price").alias("gas_price_sum")))


def daily_totals_from_measures(per: DataFrame) -> DataFrame:
    """The window's daily totals (as :func:`fork_activity`) from
    :func:`window_recipient_measures`; sums of sums are exact."""
    return per.groupBy("day").agg(
        F.try_divide(F.sum("gas_sum").cast("double"), F.sum("gas_count")).alias("total_avg_gas"),
        F.sum("gas_price_sum").cast("decimal(38,0)").alias("total_gas_price"),
        F.sum("address_value").cast("decimal(38,0)").alias("total_value"))


def top_recipients_from_measures(per: DataFrame, k: int = 10) -> DataFrame:
    return top_k(per.select("day", "to_address", "address_value"), "address_value", k,
                 ["day", "to_address"])


def fork_before_after_comparison(tx: DataFrame, forks=FORKS) -> DataFrame:
    """Transfers, Wei, mean gas price and senders in the week before and the
    week after each fork instant; six rows, empty periods included.

    Each transfer is tagged with the (fork, period) windows it falls in, so
    one scan and one aggregation serve all forks; the scan reads only the
    union of the windows.
    """
    ts = F.col("block_timestamp")
    spans = []
    for fk in forks:
        t0 = fk.instant_seconds
        spans.append((fk.name, "before", t0 - WEEK_SECONDS, t0))
        spans.append((fk.name, "after", t0, t0 + WEEK_SECONDS))
    any_span = None
    for _, _, lo, hi in spans:
        cond = (ts >= F.lit(lo)) & (ts < F.lit(hi))
        any_span = cond if any_span is None else (any_span | cond)
    tags = F.array(*[F.when((ts >= F.lit(lo)) & (ts < F.lit(hi)),
                            F.struct(F.lit(name).alias("fork"), F.lit(period).alias("period")))
                     for name, period, lo, hi in spans])
    tagged = (tx.where(any_span)
              .select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("tag"),
                      "from_address", "value", "gas_price"))
    agg = tagged.groupBy(F.col("tag.fork").alias("fork"), F.col("tag.period").alias("period")).agg(
        F.count(F.lit(1)).alias("num_transfers"),
        F.sum("value").alias("total_value"),
        F.try_divide(F.sum("gas_price").cast("double"), F.count("gas_price")).alias("avg_gas_price"),
        F.count_distinct("from_address").alias("senders"))
    spark = tx.sparkSession
    frame = spark.createDataFrame([(n, p) for n, p, _, _ in spans], "fork string, period string")
    joined = frame.join(F.broadcast(agg), ["fork", "period"], "left")
    return joined.select(
        "fork", "period",
        F.coalesce("num_transfers", F.lit(0)).cast("bigint").alias("num_transfers"),
        "total_value", "avg_gas_price",
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"))


def _window_sql(fk: ForkWindow) -> str:
    return (f"block_timestamp >= {fk.start_seconds} AND block_timestamp < {fk.end_seconds}")


def _activity_sql(fk: ForkWindow) -> str:
    return f"""
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       CAST(sum(gas) AS DOUBLE) / count(gas) AS total_avg_gas,
       sum(gas_price) AS total_gas_price, sum(value) AS total_value
FROM eth_transactions WHERE {_window_sql(fk)} GROUP BY 1
"""


def _top_sql(fk: ForkWindow) -> str:
    return f"""
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') AS day,
       to_address, sum(value) AS address_value
FROM eth_transactions WHERE {_window_sql(fk)} GROUP BY 1, 2
ORDER BY address_value DESC NULLS LAST, day ASC NULLS LAST, to_address ASC NULLS LAST LIMIT 10
"""


DAO_WINDOW_ROWS_SQL = f"SELECT * FROM eth_transactions WHERE {_window_sql(DAO)}"
HOMESTEAD_ACTIVITY_SQL = _activity_sql(HOMESTEAD)
HOMESTEAD_TOP_RECIPIENTS_SQL = _top_sql(HOMESTEAD)
DAO_ACTIVITY_SQL = _activity_sql(DAO)
DAO_TOP_RECIPIENTS_SQL = _top_sql(DAO)
BYZANTIUM_ACTIVITY_SQL = _activity_sql(BYZANTIUM)
BYZANTIUM_TOP_RECIPIENTS_SQL = _top_sql(BYZANTIUM)


def _comparison_sql() -> str:
    rows = []
    for fk in FORKS:
        t0 = fk.instant_seconds
        rows.append(f"('{fk.name}', 'before', {t0 - WEEK_SECONDS}, {t0})")
        rows.append(f"('{fk.name}', 'after', {t0}, {t0 + WEEK_SECONDS})")
    values = ", ".join(rows)
    return f"""
WITH w(fork, period, lo, hi) AS (VALUES {values})
SELECT w.fork, w.period, count(t.block_number) AS num_transfers, sum(t.value) AS total_value,
       CAST(sum(t.gas_price) AS DOUBLE) / count(t.gas_price) AS avg_gas_price,
       count(DISTINCT t.from_address) AS senders
FROM w LEFT JOIN eth_transactions t ON t.block_timestamp >= w.lo AND t.block_timestamp < w.hi
GROUP BY 1, 2
"""


FORK_BEFORE_AFTER_COMPARISON_SQL = _comparison_sql()
