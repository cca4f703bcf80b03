"""How much of everyone's money stems from reported scams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.absorption import absorbed_means
from ledgerlens.operators.graph import graph_nodes, reachable
from ledgerlens.plans.fraud import flagged_addresses
from ledgerlens.session import reliable_checkpoint


def scam_money_share(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """For every address the Wei it ``received`` from others and the ``share``
    of it that stems from reported scam addresses.

    A flagged address has share 1.  Any other has the mean of its payers'
    shares, weighted by what each of them paid, so scam money is carried on
    through all later holders; without receipts the share is 0.  Self-transfers
    and the order in time play no part.

    Shares are solved only among addresses that scam money can reach, as all
    others have 0; going back from there along payments always ends outside or
    at a flagged address, so the solution is the only one.
    """
    paid = tx.where("from_address is not null and to_address is not null and from_address <> to_address and value > 0")
    amounts = reliable_checkpoint(paid.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
                                  .agg(F.sum("value").cast("decimal(38,0)").alias("value")))
    received = reliable_checkpoint(amounts.groupBy(F.col("dst").alias("address")).agg(F.sum("value").cast("decimal(38,0)").alias("received")))
    addresses = reliable_checkpoint(graph_nodes(tx).withColumnRenamed("node", "address"))
    flagged = reliable_checkpoint(addresses.join(flagged_addresses(scams).select("address").distinct(), "address", "left_semi"))

    reached = reachable(flagged.select(F.col("address").alias("node")), amounts)
    held = reliable_checkpoint(reached.join(flagged, reached["node"] == flagged["address"], "left_anti"))
    into = (amounts.join(held.select(F.col("node").alias("dst")), "dst", "left_semi")
            .join(received.select(F.col("address").alias("dst"), "received"), "dst"))
    weighted = reliable_checkpoint(into.select("src", "dst", (F.col("value").cast("double") / F.col("received").cast("double")).alias("weight")))
    from_flagged = weighted.join(flagged.select(F.col("address").alias("src")), "src", "left_semi").groupBy("dst").agg(F.sum("weight").alias("constant"))
    constants = held.join(from_flagged, held["node"] == from_flagged["dst"], "left").select("node", F.coalesce("constant", F.lit(0.0)).alias("constant"))
    inner = weighted.join(held.select(F.col("node").alias("src")), "src", "left_semi")

    shares = (absorbed_means(inner, constants).select(F.col("node").alias("address"), F.greatest(F.least("value", F.lit(1.0)), F.lit(0.0)).alias("share"))
              .unionByName(flagged.withColumn("share", F.lit(1.0))))
    return (addresses.join(received, "address", "left").join(shares, "address", "left")
            .select("address", F.coalesce("received", F.lit(0).cast("decimal(38,0)")).alias("received"),
                    F.coalesce("share", F.lit(0.0)).alias("share")))
