"""Running totals over a whole table in order, without one task seeing it all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint


def totals_before(df: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``before_<column>``: the sum of ``column`` over the rows of the same
    ``group`` that come earlier by ``order``, 0 for the first.

    ``(group, order)`` must be unique.  The rows are cut into ranges of about
    equal size, so a group that holds most of the table is spread over many
    tasks; a second, tiny window carries the totals of whole ranges on.  The
    ranges are checkpointed, since their bounds come from a sample and must not
    move between the two steps.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.repartitionByRange(parts, group, order).withColumn("_range", F.spark_partition_id()))
    earlier_ranges = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("_range", group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and group in it.
    carried = (ranged.groupBy("_range", group).agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
               .select("_range", group, *[F.sum(f"_sum_{c}").over(earlier_ranges).alias(f"_carried_{c}") for c in columns]))
    total = [(F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)) + F.coalesce(f"_carried_{c}", F.lit(0)))
             .cast(df.schema[c].dataType).alias(f"before_{c}") for c in columns]
    return ranged.join(carried, ["_range", group]).select(*df.columns, *total)
