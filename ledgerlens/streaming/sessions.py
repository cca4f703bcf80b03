"""Activity sessions of senders.

A session is a maximal run of a sender's transfer times in which each time
is at most ``gap`` seconds after the previous one.  The transfers of a batch are
grouped into sessions first, and only those meet the sessions that stand
(:func:`changed_sessions`).  Sessions that come within ``gap`` of each
other merge, so the result does not depend on arrival order and late rows may
join or extend earlier sessions.

The functions on arrays do the same for the times of one sender.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800


def sessions_of_times(times: np.ndarray, gap: int = SESSION_GAP_SECONDS):
    """Sessions (starts, ends, counts) of an array of times."""
    t = np.sort(np.asarray(times, dtype=np.int64))
    if t.size == 0:
        return (np.empty(0, np.int64),) * 3
    cut = np.flatnonzero(np.diff(t) > gap) + 1
    starts = t[np.r_[0, cut]]
    ends = t[np.r_[cut - 1, t.size - 1]]
    counts = np.diff(np.r_[0, cut, t.size]).astype(np.int64)
    return starts, ends, counts


def merge_sessions(a, b, gap: int = SESSION_GAP_SECONDS):
    """Merge two session lists into one, joining sessions within ``gap``."""
    starts = np.concatenate([a[0], b[0]])
    if starts.size == 0:
        return a
    ends = np.concatenate([a[1], b[1]])
    counts = np.concatenate([a[2], b[2]])
    order = np.argsort(starts, kind="stable")
    starts, ends, counts = starts[order], ends[order], counts[order]
    reach = np.maximum.accumulate(ends)
    cut = np.flatnonzero(starts[1:] - reach[:-1] > gap) + 1
    bounds = np.r_[0, cut]
    new_starts = starts[bounds]
    new_ends = np.maximum.reduceat(ends, bounds)
    new_counts = np.add.reduceat(counts, bounds)
    return new_starts, new_ends, new_counts


def sessions_of_arrivals(tx: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions inside a batch of arriving transfers.

    Transfers of one sender and time are summed before they are shuffled, and
    the sessions of a busy sender are merged row by row, not held in memory.
    """
    # A second is taken as two microseconds, so that no time in the data is too large for a timestamp
    # and none falls exactly on the end of a window.
    session = F.session_window(F.timestamp_micros(F.col("block_timestamp") * 2), f"{2 * gap + 1} microseconds")
    return (tx.groupBy("from_address", session.alias("session"))
            .agg(F.min("block_timestamp").alias("session_start"), F.max("block_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("num_transfers"))
            .drop("session"))


def session_changes(before, after) -> pd.DataFrame:
    """What turns the session list ``before`` into ``after``: new and changed
    sessions, and those whose start no longer begins one as ``removed``."""
    old = pd.DataFrame(dict(zip(("session_start", "session_end", "num_transfers"), before)))
    new = pd.DataFrame(dict(zip(("session_start", "session_end", "num_transfers"), after)))
    # Transfers are only ever added, so a session changed if its count did.
    known = new.merge(old[["session_start", "num_transfers"]], "left", "session_start", suffixes=("", "_before"))
    changed = new[(known["num_transfers"] != known["num_transfers_before"]).to_numpy()]
    gone = old[~old["session_start"].isin(new["session_start"])]
    return pd.concat([changed.assign(removed=False), gone.assign(removed=True)], ignore_index=True)


def changed_sessions(before: DataFrame, arrived: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """:func:`session_changes` for all senders at once: what ``arrived``
    sessions turn the standing sessions ``before`` into.

    Both have ``from_address``, ``session_start``, ``session_end`` and
    ``num_transfers``; only the sessions of a sender meet, in one shuffle.
    """
    # Of two equal starts the standing session comes first: it stays.
    in_order = Window.partitionBy("from_address").orderBy("session_start", "arrived")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (before.withColumn("arrived", F.lit(False)).unionByName(arrived.withColumn("arrived", F.lit(True)))
              .withColumn("begins", F.coalesce(F.col("session_start") - reach > gap, F.lit(True))))
    joined = pieces.withColumn("joins", F.last(F.when(F.col("begins"), F.col("session_start")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stands = F.struct(F.col("joins").alias("session_start"), F.lit(False).alias("removed"))
    gone = F.struct("session_start", F.lit(True).alias("removed"))
    roles = F.when(F.col("arrived") | F.col("begins"), F.array(stands)).otherwise(F.array(stands, gone))
    return (joined.select("from_address", "session_end", "num_transfers", "arrived", F.explode(roles).alias("s"))
            .groupBy("from_address", F.col("s.session_start").alias("session_start"), F.col("s.removed").alias("removed"))
            .agg(F.max("session_end").alias("session_end"), F.sum("num_transfers").alias("num_transfers"), F.max("arrived").alias("arrived"))
            .where("arrived OR removed").select("from_address", "session_start", "session_end", "num_transfers", "removed"))
