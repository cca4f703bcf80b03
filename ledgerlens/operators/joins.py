"""Joins with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large input.  Beyond the bound the DataFrame is returned unmarked and the
    planner falls back to a shuffle join (which adaptive execution can still
    turn into a broadcast once it has measured the shuffle).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(big: DataFrame, key: str, min_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``big``.

    At most ``1 / min_share`` keys can qualify, so the result is small by
    construction and safe to broadcast.  Counts are partially aggregated, so
    finding them never shuffles a hot key row by row.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(total * min_share)).select(key)


def split_hot_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner equi-join of ``big`` to ``small`` (one row per key) on ``key``,
    with hot keys taken apart.

    Rows of ``big`` with a hot key meet a broadcast of the few matching
    ``small`` rows (one per hot key), so they are never shuffled; the other
    rows take an ordinary shuffle join.  ``hot`` must be bounded, as
    :func:`hot_keys` is.
    """
    hot_b = F.broadcast(hot)
    big_hot = big.join(hot_b, key, "left_semi")
    big_cold = big.join(hot_b, key, "left_anti")
    small_hot = F.broadcast(small.join(hot_b, key, "left_semi"))
    return big_hot.join(small_hot, key).unionByName(big_cold.join(small, key))


def split_hot_semi_join(big: DataFrame, keys: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in ``keys`` (one column ``key``),
    with hot keys taken apart as in :func:`split_hot_join`."""
    hot_b = F.broadcast(hot)
    big_hot = big.join(hot_b, key, "left_semi")
    big_cold = big.join(hot_b, key, "left_anti")
    keys_hot = F.broadcast(keys.join(hot_b, key, "left_semi"))
    return big_hot.join(keys_hot, key, "left_semi").unionByName(big_cold.join(keys, key, "left_semi"))


def left_lookup(big: DataFrame, small: DataFrame, key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of ``big`` to ``small`` (one row per ``key``) that no key can
    pile up in one task.

    Up to ``max_rows`` rows ``small`` is broadcast.  Beyond, hot keys meet a
    broadcast of their own few rows, and rows without a key, which match
    nothing, are not shuffled at all.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), key, "left")
    known = big.where(F.col(key).isNotNull())
    hot = F.broadcast(hot_keys(known, key))
    found = known.join(hot, key, "left_semi").join(F.broadcast(small.join(hot, key, "left_semi")), key, "left")
    others = known.join(hot, key, "left_anti").join(small, key, "left")
    return found.unionByName(others).unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)
