"""Multiset comparison of two results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_multisets(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      left_name: str = "left_count", right_name: str = "right_count") -> DataFrame:
    """One row per distinct key tuple found on either side, with how often it
    occurs on each side (0 when absent).  Keys compare NULL-safely."""
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias(left_name)).alias("l")
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias(right_name)).alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = lc.join(rc, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        F.coalesce(F.col(f"l.{left_name}"), F.lit(0)).alias(left_name),
        F.coalesce(F.col(f"r.{right_name}"), F.lit(0)).alias(right_name),
    )
