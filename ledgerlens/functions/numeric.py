"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_as_double(c) -> Column:
    """Aggregate: sum of the non-NULL values divided by their count, as a double.

    Spark's ``avg`` of a ``decimal(38,0)`` keeps only a few decimal places;
    dividing the exact sum as a double gives the plain mean.  NULL when the
    group has no non-NULL value.
    """
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def decimal_digits(c) -> Column:
    """Number of decimal digits of an integer value; 0 for zero."""
    x = _col(c)
    return (F.when(x == 0, F.lit(0))
            .otherwise(F.length(F.abs(x).cast("decimal(38,0)").cast("string")))).cast("int")
