"""What addresses hold, how unevenly, and for how long.

Balances are those that the transfers imply: fees and mining rewards are not
part of the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import MONTH_FORMAT, SECONDS_PER_DAY, epoch_date, epoch_day_number
from ledgerlens.operators.ordered import totals_before
from ledgerlens.plans.flows import month_end_balances
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS, WEI

RICHEST = 10


def holdings_concentration_by_month(tx: DataFrame) -> DataFrame:
    """Holders at the end of each calendar month, what they hold together, the
    share of the ten largest balances, and the Gini coefficient.

    A balance stands until its address is next active, so it is repeated for
    the months between.  Equal balances of a month are counted together before
    they are ordered, and a month is ordered in ranges over many tasks.
    """
    month_start = F.to_date("month", MONTH_FORMAT)
    one_month = F.expr("interval 1 month")
    span = tx.agg(F.trunc(epoch_date(F.min("block_timestamp")), "month").alias("first"),
                  F.trunc(epoch_date(F.max("block_timestamp")), "month").alias("last"))
    last_month = F.lit(span.first()["last"]).cast("date")
    calendar = span.select(F.explode(F.sequence("first", "last", one_month)).alias("start"))

    next_active = F.lead("start").over(Window.partitionBy("address").orderBy("start"))
    standing = (month_end_balances(tx).select("address", month_start.alias("start"), "balance")
                .withColumn("until", F.add_months(next_active, -1)).where("balance > 0")
                .select(F.explode(F.sequence("start", F.coalesce("until", last_month), one_month)).alias("start"), "balance"))
    levels = standing.groupBy("start", "balance").agg(F.count(F.lit(1)).alias("n"))
    ranked = reliable_checkpoint(totals_before(levels, "start", "balance", ["n"]))

    totals = ranked.groupBy("start").agg(F.sum("n").alias("holders"), F.sum(F.col("balance") * F.col("n")).cast(WEI).alias("total_held"))
    # Of n balances in rising order the i-th counts 2i - n - 1 times in the sum
    # of all differences; equal balances share the mean of their places.
    weight = (2 * F.col("before_n") + F.col("n") - F.col("holders")).cast("double") * F.col("n")
    among_richest = F.greatest(F.lit(0), F.least("n", F.lit(RICHEST) - (F.col("holders") - F.col("before_n") - F.col("n"))))
    held = F.col("total_held").cast("double")
    months = (ranked.join(F.broadcast(totals), "start").groupBy("start", "holders", "total_held")
              .agg(F.sum(F.col("balance") * among_richest).cast("double").alias("top"),
                   F.sum(F.col("balance").cast("double") * weight).alias("differences"))
              .select("start", "holders", "total_held", (F.col("top") / held).alias("top_10_share"),
                      (F.col("differences") / (F.col("holders") * held)).alias("gini")))
    return (calendar.join(months, "start", "left")
            .select(F.date_format("start", MONTH_FORMAT).alias("month"), F.coalesce("holders", F.lit(0)).alias("holders"),
                    F.coalesce("total_held", F.lit(0)).cast(WEI).alias("total_held"), "top_10_share", "gini"))


HOLDINGS_CONCENTRATION_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM eth_transactions WHERE block_timestamp IS NOT NULL),
s AS (SELECT to_address AS address, block_timestamp AS ts, value AS v FROM d UNION ALL SELECT from_address, block_timestamp, -value FROM d),
c AS (SELECT address, date_trunc('month', make_timestamp(ts * 1000000)) AS start, coalesce(sum(v), 0) AS v
      FROM s WHERE address IS NOT NULL GROUP BY ALL),
m AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM c),
b AS (SELECT m.start, address, sum(v) AS balance FROM m JOIN c ON c.start <= m.start GROUP BY ALL HAVING sum(v) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY start ORDER BY balance) AS i, count(*) OVER (PARTITION BY start) AS n FROM b)
SELECT strftime(m.start, '%Y.%m') AS month, count(balance) AS holders, CAST(coalesce(sum(balance), 0) AS DECIMAL(38,0)) AS total_held,
       CAST(sum(balance) FILTER (i > n - 10) AS DOUBLE) / CAST(sum(balance) AS DOUBLE) AS top_10_share,
       sum((2 * i - n - 1) * CAST(balance AS DOUBLE)) / (any_value(n) * CAST(sum(balance) AS DOUBLE)) AS gini
FROM m LEFT JOIN r USING (start) GROUP BY m.start
"""


def money_holding_time(tx: DataFrame) -> DataFrame:
    """Per address that received money: how much of it was passed on, oldest
    first, and how long that part was held on average.

    Receipts and payments need not be matched one by one.  The mean time held
    is the mean time of the payments less the mean time of the receipts they
    use up, and those are the address's first ``spent`` Wei.  What the address
    could not pay from receipts up to a moment is the highest excess of
    payments over receipts until then.

    An address's history is cut into days: each day is summed up alone, and
    only one row a day goes through the address's own window, so an exchange
    with a large part of all transfers fills no single task.  Single moments
    are looked at again only on days that the sums leave open.
    """
    nothing = F.lit(0).cast(WEI)
    once = (tx.where("value > 0 and block_timestamp is not null and not (from_address <=> to_address)")
            .select(*TRANSACTION_COLUMNS).distinct())
    sides = F.explode(F.array(F.struct(F.col("to_address").alias("address"), F.col("value").alias("moved")),
                              F.struct(F.col("from_address").alias("address"), (-F.col("value")).cast(WEI).alias("moved"))))
    # All that follows, up to the totals of days, stays in this one layout.
    moves = (once.select(F.col("block_timestamp").alias("at"), sides.alias("s")).where("s.address is not null")
             .select("s.address", epoch_day_number("at").alias("day"), "at", "s.moved").where("day is not null").repartition("address", "day"))
    came, went = F.when(F.col("moved") > 0, F.col("moved")), F.when(F.col("moved") < 0, -F.col("moved"))
    moments = moves.groupBy("address", "day", "at").agg(F.coalesce(F.sum(came), nothing).cast(WEI).alias("came"),
                                                        F.coalesce(F.sum(went), nothing).cast(WEI).alias("went"))

    in_day = Window.partitionBy("address", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = (moments.withColumn("came_so_far", F.sum("came").over(in_day).cast(WEI))
               .withColumn("excess", (F.sum("went").over(in_day) - F.col("came_so_far")).cast(WEI))
               .withColumn("peak", F.max("excess").over(in_day))
               .withColumn("last_peak", F.lag("peak").over(Window.partitionBy("address", "day").orderBy("at"))))

    earlier = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("address")
    second = F.col("at") - F.col("day") * F.lit(SECONDS_PER_DAY)
    days = (running.groupBy("address", "day")
            .agg(F.sum("came").cast(WEI).alias("came"), F.sum("went").cast(WEI).alias("went"), F.max("peak").alias("peak"),
                 F.sum((F.col("came") * second).cast(WEI)).cast(WEI).alias("came_seconds"),
                 F.sum((F.col("went") * second).cast(WEI)).cast(WEI).alias("went_seconds"),
                 F.count(F.lit(1)).alias("moments"), F.max("at").alias("at"))
            .withColumn("came_before", F.coalesce(F.sum("came").over(earlier), nothing).cast(WEI))
            .withColumn("excess_before", (F.coalesce(F.sum("went").over(earlier), nothing) - F.col("came_before")).cast(WEI))
            .withColumn("day_peak", (F.col("excess_before") + F.col("peak")).cast(WEI))
            .withColumn("peak_before", F.greatest(nothing, F.max("day_peak").over(earlier)))
            .withColumn("spent", (F.sum("went").over(whole) - F.greatest(nothing, F.max("day_peak").over(whole))).cast(WEI))
            .withColumn("first_day", F.min("day").over(whole)))

    # Payments above what is at hand raise the peak; the rest of a payment is spent.
    def raised(peak: str) -> Column:
        return F.greatest("peak_before", F.col("excess_before") + F.col(peak)).cast(WEI)

    def used(came_until: Column) -> Column:
        return (F.least(came_until, F.col("spent")) - F.least(came_until - F.col("came"), F.col("spent"))).cast(WEI)

    # A day's sums tell the time held, unless some but not all of its money
    # counts and moved at several moments.
    days = days.withColumn("unpaid", (raised("peak") - F.col("peak_before")).cast(WEI)).withColumn("used", used(F.col("came_before") + F.col("came")))
    split = F.expr("moments > 1 and (unpaid > 0 or (used > 0 and used < came))")
    since_first = (F.col("day") - F.col("first_day")).cast("long") * F.lit(SECONDS_PER_DAY)
    of_day = (F.col("went_seconds") - F.col("unpaid") * second - F.when(F.expr("used = came"), F.col("came_seconds")).otherwise(F.col("used") * second)
              + (F.col("went") - F.col("unpaid") - F.col("used")) * since_first)
    before = F.struct("day", "came_before", "excess_before", "peak_before", "first_day")
    held = (days.groupBy("address").agg(F.sum("came").cast(WEI).alias("received"), F.max("spent").alias("spent"),
                                        F.coalesce(F.sum(F.when(~split, of_day.cast(WEI))), nothing).alias("wei_seconds"),
                                        F.collect_list(F.when(split, before)).alias("open"))
            .where("received > 0").select("address", "received", "spent", "wei_seconds", F.explode_outer("open").alias("d"))
            .select("address", "received", "spent", "wei_seconds", "d.*"))

    paid = F.col("went") - (raised("peak") - raised("last_peak"))
    seconds = F.col("at") - F.col("first_day") * F.lit(SECONDS_PER_DAY)
    more = ((paid - used(F.col("came_before") + F.col("came_so_far"))).cast(WEI) * seconds).cast(WEI)
    total = F.max("wei_seconds") + F.coalesce(F.sum(more), nothing)
    return (held.join(running, ["address", "day"], "left").groupBy("address", "received", "spent").agg(total.alias("wei_seconds"))
            .select("address", "received", "spent",
                    F.when(F.col("spent") > 0, F.col("wei_seconds").cast("double") / F.col("spent").cast("double")).alias("mean_seconds")))
