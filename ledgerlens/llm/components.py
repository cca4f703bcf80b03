"""Connected components of links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components
from ledgerlens.session import reliable_checkpoint


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node of ``links`` (columns ``a``, ``b``, both long and not null)."""
    links = reliable_checkpoint(links.select("a", "b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, links.toDF("src", "dst")).withColumnRenamed("component", "root")
