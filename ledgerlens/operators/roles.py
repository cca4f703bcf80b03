"""Address roles: one row per (transfer, role) from a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IN = "in"
OUT = "out"


def address_roles(tx: DataFrame, *extra: str) -> DataFrame:
    """Each transfer twice: as ``(address=to_address, role='in')`` and as
    ``(address=from_address, role='out')``, with the ``extra`` columns carried.

    Built with one ``inline`` over a two-element array, so the table is read
    once; NULL addresses are dropped.
    """
    carried = [F.col(c) for c in extra]
    pair = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(IN).alias("role"), *carried),
        F.struct(F.col("from_address").alias("address"), F.lit(OUT).alias("role"), *carried),
    )
    return (tx.select(F.inline(pair))
            .where(F.col("address").isNotNull()))
