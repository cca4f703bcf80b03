"""Append-only loads that are safe to rerun.

Each run of a load writes its rows into a new attempt folder
(``<table>/data/load_id=<load>/attempt=<id>/...``) and, only once that write
has committed, appends one row to ``<table>/commits``.  Readers keep, for
every load, the newest committed attempt.  A run that stops half-way leaves
an attempt no commit points to, which nothing reads; a rerun commits a new
attempt that replaces the old one for readers.  Nothing is ever deleted or
overwritten, and each row of a load is read exactly once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("load_id", StringType()), StructField("attempt", StringType()),
    StructField("committed_ns", LongType())])


def _data(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/data"


def _commits(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/commits"


def _only_missing(error: AnalysisException) -> None:
    """A folder that is not there yet is an empty table; other errors stand."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def write_load(df: DataFrame, table_dir: str, load_id: str,
               partition_cols: Sequence[str] = ()) -> str:
    """Append one load of rows as a new attempt and commit it; returns the
    attempt id."""
    attempt = uuid.uuid4().hex
    (df.withColumn("load_id", F.lit(load_id)).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy("load_id", "attempt", *partition_cols)
     .parquet(_data(table_dir)))
    spark = df.sparkSession
    (spark.createDataFrame([(load_id, attempt, time.time_ns())], COMMIT_SCHEMA)
     .coalesce(1).write.mode("append").parquet(_commits(table_dir)))
    return attempt


def write_parts(df: DataFrame, table_dir: str, part: Column, parts: Sequence[str], in_order: bool = False) -> None:
    """Replace some parts of a table, leaving all others as they are.

    ``part`` names the part of each row; every row must fall in one of
    ``parts``, and a listed part without rows becomes empty.  A part is kept as
    a load of its own (see :func:`write_load`), so readers see either all new
    parts or none, and :func:`read_loads` reads the table.  Rows that come in the
    order of their parts (``in_order``) are written where they are.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex
    named = df.withColumn("load_id", part).withColumn("attempt", F.lit(attempt))
    ((named if in_order else named.hint("rebalance", "load_id"))
     .write.mode("append").partitionBy("load_id", "attempt").parquet(_data(table_dir)))
    now = time.time_ns()
    (spark.createDataFrame([(p, attempt, now) for p in parts], COMMIT_SCHEMA)
     .coalesce(1).write.mode("append").parquet(_commits(table_dir)))


def parts_of_load(spark: SparkSession, table_dir: str, load_id: str, column: str) -> list[str]:
    """The values of partition ``column`` in any attempt of a load, superseded
    and unfinished ones included."""
    kept = StructType([StructField(c, StringType()) for c in ("load_id", "attempt", column)])
    rows = spark.read.schema(kept).parquet(_data(table_dir)).where(F.col("load_id") == load_id)
    return sorted(r[column] for r in rows.select(column).distinct().collect())


def latest_attempts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed attempt of every load (one row per load)."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(_commits(table_dir))
    except AnalysisException as e:
        _only_missing(e)
        return spark.createDataFrame([], StructType(COMMIT_SCHEMA.fields[:2]))
    return commits.groupBy("load_id").agg(F.max_by("attempt", "committed_ns").alias("attempt"))


def read_loads(spark: SparkSession, table_dir: str, schema: StructType,
               partition_cols: Sequence[str] = ()) -> DataFrame:
    """The committed rows of every load, with columns of ``schema`` and
    ``load_id``.  The attempt filter is a join on partition columns with
    one row per load, which dynamic partition pruning turns into a scan of
    the chosen attempts' files only."""
    parts = [StructField("load_id", StringType()), StructField("attempt", StringType())]
    parts += [StructField(c, StringType()) for c in partition_cols
              if c not in {f.name for f in schema.fields}]
    full = StructType(list(schema.fields) + parts)
    latest = latest_attempts(spark, table_dir)
    try:
        data = spark.read.schema(full).parquet(_data(table_dir))
    except AnalysisException as e:
        _only_missing(e)
        data = spark.createDataFrame([], full)
    kept = data.join(latest, ["load_id", "attempt"], "left_semi")
    return kept.select(*[f.name for f in schema.fields], "load_id")
