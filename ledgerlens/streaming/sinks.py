"""Sinks for streaming results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.loads import read_loads, write_load

EPOCH = "batch_id"


def changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's changed rows
    to ``out_dir`` as one committed load per batch id.

    A batch replayed after a restart has the same id and commits a new
    attempt that supersedes the first, so every batch is read exactly once
    and nothing is deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, out_dir, str(batch_id))
    return write


def read_log(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All committed batches of a changelog, with their ``batch_id``."""
    rows = read_loads(spark, out_dir, schema)
    return rows.select(*[f.name for f in schema.fields],
                       F.col("load_id").cast("long").alias(EPOCH))


def read_latest(spark: SparkSession, out_dir: str, schema: StructType,
                keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a changelog written by :func:`changelog_writer`."""
    log = read_log(spark, out_dir, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), EPOCH)
    return log.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
