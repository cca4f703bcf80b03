"""Result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write a result as a CSV folder.

    Headerless by default, and it fails rather than overwrite an existing
    folder, so a rerun never silently replaces a published result.  Text is
    written as is: leading and trailing white space is kept and
    quotes are doubled.
    """
    (df.write.mode(mode).option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
