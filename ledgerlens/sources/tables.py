"""Readers for the ledger tables.

``load_*`` read one table of a folder, ``<table>.parquet`` or else the raw
export ``<table>.csv`` (``ledger_lines.txt`` for plain lines), each a file or a
folder of part files; ``read_*_csv`` read a CSV export from any path.  All
return DataFrames with exactly the declared column types, so every analysis can
rely on them; selection and filters written later are pushed into the Parquet
scan by the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources import schemas

TRANSACTIONS_TABLE = "eth_transactions"
CONTRACTS_TABLE = "eth_contracts"
BLOCKS_TABLE = "eth_blocks"
SCAMS_TABLE = "scam_reports"
LINES_TABLE = "ledger_lines"


def table_path(tables_dir: str, name: str, suffix: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{suffix}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, in any store it reads."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _load(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
          read_export: Callable[[SparkSession, str], DataFrame], suffix: str = "csv") -> DataFrame:
    """The Parquet table, or the raw export if there is only that."""
    export = table_path(tables_dir, name, suffix)
    try:
        return conform(spark.read.parquet(table_path(tables_dir, name)), schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND" or not path_exists(spark, export):
            raise
    return read_export(spark, export)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, TRANSACTIONS_TABLE, schemas.TRANSACTIONS, read_transactions_csv)


def load_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, CONTRACTS_TABLE, schemas.CONTRACTS, read_contracts_csv)


def load_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, BLOCKS_TABLE, schemas.BLOCKS, read_blocks_csv)


def load_scams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, SCAMS_TABLE, schemas.SCAMS, read_scams_csv)


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, LINES_TABLE, schemas.LINES, read_lines, "txt")


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             mode: str = "PERMISSIVE", multi_line: bool = False) -> DataFrame:
    """Typed CSV scan of a file, folder or URI; columns bind by position.

    In the default ``PERMISSIVE`` mode a field that does not parse becomes
    NULL, a short row is padded and a long row is cut; ``FAILFAST`` raises.
    ``multi_line`` lets quoted fields span lines (free text).  A quote inside a
    quoted field is doubled; an empty field is NULL and a quoted empty one is
    empty text.
    """
    return (spark.read.schema(schema).option("header", header).option("mode", mode)
            .option("multiLine", multi_line).option("escape", '"')
            .option("nullValue", "\0").csv(path))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Text files as they are, one row per ``line``; ends of ``\\r\\n`` keep the ``\\r``."""
    return spark.read.option("lineSep", "\n").text(list(paths)).withColumnRenamed("value", "line")


def read_transactions_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, schemas.TRANSACTIONS, **options)


def read_contracts_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, schemas.CONTRACTS, **options)


def read_blocks_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_csv(spark, path, schemas.BLOCKS, **options)


def read_scams_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The watch list; its descriptions are free text with line breaks, so
    quoted fields may span lines."""
    return read_csv(spark, path, schemas.SCAMS, **{"multi_line": True, **options})


def save_bucketed(df: DataFrame, table_name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` as a catalog table at ``path``, bucketed and sorted by
    ``key`` into ``buckets`` files per write, and return the table.

    Two tables bucketed the same way on their join keys (transfers on
    ``block_number``, blocks on ``number``) join without shuffling either
    side; the quality checks that meet transfers and blocks benefit most.
    The write fails rather than replace an existing table.
    """
    (df.write.bucketBy(buckets, key).sortBy(key).option("path", path)
     .mode("errorifexists").saveAsTable(table_name))
    return df.sparkSession.table(table_name)
