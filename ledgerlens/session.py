"""Session settings and the shared working folder.

The settings here are the ones the library relies on for scale: adaptive
query execution (partition coalescing and skew-join splitting) and a UTC
session time zone for display.  The time-bucket functions do not depend on
the session time zone, so results are the same either way.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Batch jobs: no web UI unless asked for with spark.ui.enabled=true.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, one is set below the warehouse folder so
    that iterative jobs can still cut their lineage with ``checkpoint()``.  On
    a cluster that is an error if the warehouse is a folder of one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        # A path without a scheme lies in the cluster's default file system.
        if warehouse.startswith("file:") and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse.rstrip("/") + "/_ledgerlens_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared folder.

    Each call gets its own folder, so runs never see each other's state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ledgerlens/{name}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executor
    that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared space and read
    back.

    Like :func:`reliable_checkpoint`, but the planner starts afresh: it carries
    the constraints of a checkpointed table on, and after many rounds of joins
    on renamed columns planning takes longer than the work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
