"""Deterministic rankings.

Every ranking breaks ties on explicit columns, so results never depend on
partitioning.  A global top-k is ``orderBy().limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its best k rows and only
those reach the final merge.  Top-k per group uses ``row_number`` over a
window with a filter on the rank, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a huge group never reaches one
task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def _asc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def ordering(measure, tie_breakers: Sequence = ()) -> list[Column]:
    """Measure descending with NULLs last, then tie-breakers ascending, NULLs last."""
    return [_desc(measure)] + [_asc(t) for t in tie_breakers]


def sort_descending(df: DataFrame, measure, tie_breakers: Sequence = ()) -> DataFrame:
    """Global sort on one measure, NULLs last, ties ascending."""
    return df.orderBy(*ordering(measure, tie_breakers))


def top_k(df: DataFrame, measure, k: int = 10, tie_breakers: Sequence = ()) -> DataFrame:
    """The k rows with the largest measure (NULLs last), ties ascending."""
    return df.orderBy(*ordering(measure, tie_breakers)).limit(k)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], measure, k: int = 10,
                    tie_breakers: Sequence = (), rank_col: str = "rank") -> DataFrame:
    """The k best rows of each group with their rank 1..k (no gaps)."""
    w = Window.partitionBy(*group_cols).orderBy(*ordering(measure, tie_breakers))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
