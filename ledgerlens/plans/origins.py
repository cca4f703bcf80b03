"""Which addresses belong together by the money that set them up or the
exchange account they pay into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import edges_to_ids, index_nodes, transfer_edges
from ledgerlens.operators.joins import broadcast_if_bounded, left_lookup
from ledgerlens.plans.network import named_components
from ledgerlens.session import reliable_checkpoint, stored_table

EXCHANGE_SHARE_PERCENT = 1


def address_funding_origins(tx: DataFrame) -> DataFrame:
    """Each address that received money, its first funder, and the address at
    the start of the chain of first payments that leads to it.

    The chain goes on from a funder that was itself funded strictly earlier.
    Every round replaces the place that an address has reached by the place
    that one has reached, so chains double in length and a chain of a million
    payments takes twenty rounds.
    """
    paid = tx.where("value > 0 and block_timestamp is not null and from_address <> to_address")
    first = reliable_checkpoint(
        paid.groupBy(F.col("to_address").alias("address"))
        .agg(F.min(F.struct("block_timestamp", "from_address")).alias("f"))
        .select("address", F.col("f.from_address").alias("funder"), F.col("f.block_timestamp").alias("funded_at")))
    times = first.select(F.col("address").alias("funder"), F.col("funded_at").alias("before"))
    chains = stored_table(
        left_lookup(first, times, "funder")
        .select("address", "funder", "funded_at", F.col("funder").alias("origin"), F.lit(1).alias("steps"),
                F.coalesce(F.col("before") < F.col("funded_at"), F.lit(False)).alias("goes_on")), "funding_chains")
    while not chains.where("goes_on").isEmpty():
        reached = chains.select(F.col("address").alias("origin"), F.col("origin").alias("next"),
                                F.col("steps").alias("more"), F.col("goes_on").alias("then"))
        longer = (left_lookup(chains.where("goes_on"), reached, "origin")
                  .select("address", "funder", "funded_at", F.col("next").alias("origin"),
                          (F.col("steps") + F.col("more")).alias("steps"), F.col("then").alias("goes_on")))
        chains = stored_table(chains.where("not goes_on").unionByName(longer), "funding_chains")
    return chains.select("address", "funder", "funded_at", "origin", "steps")


ADDRESS_FUNDING_ORIGINS_SQL = """
WITH RECURSIVE p AS (SELECT * FROM eth_transactions WHERE value > 0 AND block_timestamp IS NOT NULL AND from_address <> to_address),
t AS (SELECT to_address AS address, min(block_timestamp) AS funded_at FROM p GROUP BY 1),
f AS (SELECT address, funded_at, min(from_address) AS funder FROM t JOIN p ON to_address = address AND block_timestamp = funded_at GROUP BY ALL),
walk AS (
  SELECT address, funder AS origin, funded_at AS before, 1 AS steps FROM f
  UNION ALL
  SELECT w.address, f.funder, f.funded_at, w.steps + 1 FROM walk w JOIN f ON f.address = w.origin AND f.funded_at < w.before)
SELECT address, any_value(funder) AS funder, any_value(funded_at) AS funded_at, arg_max(origin, steps) AS origin, max(steps) AS steps
FROM walk JOIN f USING (address) GROUP BY address
"""


def deposit_address_owners(tx: DataFrame) -> DataFrame:
    """Accounts that pay into the same exchange deposit address, with the
    smallest address of their group as the owner.

    An exchange trades with at least one percent of all addresses.  A deposit
    address receives money and passes it to one exchange and to nobody else.
    """
    edges = reliable_checkpoint(transfer_edges(tx.where("value > 0")))
    partners = (edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
                .groupBy(F.col("src").alias("address")).agg(F.count(F.lit(1)).alias("n")))
    partners = reliable_checkpoint(partners)
    addresses = partners.count()
    exchanges = broadcast_if_bounded(partners.where(F.col("n") * 100 >= addresses * EXCHANGE_SHARE_PERCENT).select("address"))

    sends_to_one = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("address")).where("n = 1")
    forwards = sends_to_one.join(exchanges, "address", "left_semi").select(F.col("src").alias("address"))
    receivers = edges.select(F.col("dst").alias("address")).distinct()
    deposits = reliable_checkpoint(forwards.join(exchanges, "address", "left_anti").join(receivers, "address", "left_semi"))

    # No payment to an exchange can reach a deposit address, so the busiest
    # recipients leave before anything is shuffled.
    to_others = edges.join(exchanges.withColumnRenamed("address", "dst"), "dst", "left_anti")
    links = reliable_checkpoint(to_others.join(exchanges.withColumnRenamed("address", "src"), "src", "left_anti")
                                .join(deposits.withColumnRenamed("address", "dst"), "dst", "left_semi").select("src", "dst"))
    roles = (deposits.withColumn("role", F.lit("deposit"))
             .unionByName(links.select(F.col("src").alias("address")).distinct().withColumn("role", F.lit("depositor"))))
    index = index_nodes(roles.select(F.col("address").alias("node")))
    owners = named_components(index, reliable_checkpoint(edges_to_ids(links, index)))
    return roles.join(owners, "address").select("address", "role", F.col("component").alias("owner"))


DEPOSIT_ADDRESS_OWNERS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT from_address AS src, to_address AS dst FROM eth_transactions WHERE value > 0 AND from_address <> to_address),
k AS (SELECT address, count(*) AS n FROM (SELECT src AS address, dst AS other FROM e UNION SELECT dst, src FROM e) GROUP BY 1),
x AS (SELECT address FROM k WHERE n * 100 >= (SELECT count(*) FROM k)),
d AS (SELECT src AS address FROM e GROUP BY 1 HAVING count(*) = 1 AND min(dst) IN (FROM x) AND src NOT IN (FROM x) AND src IN (SELECT dst FROM e)),
l AS (SELECT src, dst FROM e WHERE dst IN (FROM d) AND src NOT IN (FROM x)),
b AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
walk AS (SELECT address AS a, address AS b FROM (FROM d UNION SELECT src FROM l)
         UNION SELECT walk.a, b.b FROM walk JOIN b ON b.a = walk.b)
SELECT a AS address, CASE WHEN a IN (FROM d) THEN 'deposit' ELSE 'depositor' END AS role, min(b) AS owner FROM walk GROUP BY 1
"""
