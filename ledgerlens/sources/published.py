"""A stored table of transfers that loads merge into month by month, and views
that show SQL readers finished loads only.

Every load writes the months it touches as a new version folder and then
commits their names; all other months stay as they are.  A load that stops
half-way leaves a folder that nothing names, and running it again adds nothing
twice.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions import epoch_month
from ledgerlens.sources import schemas
from ledgerlens.sources.schemas import TRANSACTION_COLUMNS

STORED = StructType(schemas.TRANSACTIONS.fields + [StructField("month", StringType())])
_COMMITS = "version string, month string, stored long, committed_ns long"


def _within(months: Iterable[str | None]) -> Column:
    """Rows of some months; None stands for rows without a time."""
    known = [m for m in months if m is not None]
    return F.col("month").isin(known) | (F.col("month").isNull() & F.lit(len(known) < len(list(months))))


def current_months(spark: SparkSession, store_dir: str) -> dict[str | None, tuple[str, int]]:
    """For each stored month the version that holds it and its number of rows."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{store_dir.rstrip('/')}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = commits.groupBy("month").agg(F.max_by(F.struct("version", "stored"), "committed_ns").alias("c"))
    return {r.month: (r.c.version, r.c.stored) for r in newest.collect()}


def _versions(current: dict[str | None, tuple[str, int]]) -> dict[str, list[str | None]]:
    held = defaultdict(list)
    for month, (version, _) in current.items():
        held[version].append(month)
    return held


def read_stored(spark: SparkSession, store_dir: str, months: Iterable[str | None] | None = None) -> DataFrame:
    """The distinct transfers stored so far, of all or some months."""
    current = current_months(spark, store_dir)
    rows = spark.createDataFrame([], STORED)
    wanted = current if months is None else {m: current[m] for m in months if m in current}
    for version, held in _versions(wanted).items():
        part = spark.read.schema(STORED).parquet(f"{store_dir.rstrip('/')}/versions/{version}")
        rows = rows.unionByName(part.where(_within(held)))
    return rows


def _distinct_by_month(rows: DataFrame) -> DataFrame:
    """Distinct rows in the order of months and blocks, so that one shuffle both
    brings copies together and gives each month few files and a busy month more
    than one writer."""
    return rows.repartitionByRange("month", "block_number").distinct()


def merge_load(tx: DataFrame, store_dir: str) -> list[tuple[str | None, int, int, int]]:
    """Merge transfers into the store, each distinct row once (NULL equal to
    NULL), and return for each month of the load: month, rows that arrived,
    distinct rows that were new, distinct rows stored now."""
    spark = tx.sparkSession
    rows = tx.select(*TRANSACTION_COLUMNS, epoch_month("block_timestamp").alias("month"))
    arrived = {r.month: r.n for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not arrived:
        return []
    before = current_months(spark, store_dir)
    version, base = uuid.uuid4().hex, store_dir.rstrip("/")
    _distinct_by_month(read_stored(spark, store_dir, arrived).unionByName(rows)).write.partitionBy("month").parquet(f"{base}/versions/{version}")
    written = spark.read.schema(STORED).parquet(f"{base}/versions/{version}").groupBy("month").agg(F.count(F.lit(1)).alias("stored"))
    stored = {r.month: r.stored for r in written.collect()}
    now = time.time_ns()
    (spark.createDataFrame([(version, m, n, now) for m, n in stored.items()], _COMMITS)
     .coalesce(1).write.mode("append").parquet(f"{base}/commits"))
    return [(m, n, stored[m] - (before[m][1] if m in before else 0), stored[m]) for m, n in arrived.items()]


def publish_view(spark: SparkSession, name: str, schema: StructType, folders: dict[str, list[str | None] | None]) -> None:
    """Let the catalog view ``name`` show the rows of ``folders``, each split by
    ``month``, and of these only the months listed (None: all).

    The view changes in one step, so readers see the old rows or the new ones.
    Its months are text, whatever a reader would guess from folder names.
    """
    parts = []
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    for folder, months in folders.items():
        table = f"{name}_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{folder}'")
        spark.sql(f"MSCK REPAIR TABLE {table}")
        known = ", ".join(f"'{m}'" for m in months or () if m is not None)
        chosen = [f"month IN ({known})"] * bool(known) + ["month IS NULL"] * (None in (months or ()))
        parts.append(f"SELECT * FROM {table}" + (f" WHERE {' OR '.join(chosen)}" if months is not None else ""))
    if not parts:
        parts = ["SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields) + " WHERE false"]
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + " UNION ALL ".join(parts))


def publish_stored(spark: SparkSession, store_dir: str, name: str) -> None:
    """Show the store's finished loads to SQL readers as the view ``name``."""
    held = _versions(current_months(spark, store_dir))
    publish_view(spark, name, STORED, {f"{store_dir.rstrip('/')}/versions/{v}": months for v, months in held.items()})
