"""Column expressions: UTC time buckets, address checks and exact arithmetic.

All are built from Spark's native functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from ledgerlens.functions.address import is_hex_address, normalize_address
from ledgerlens.functions.numeric import decimal_digits, mean_as_double
from ledgerlens.functions.time import (
    creation_month,
    day_bound,
    epoch_date,
    epoch_day,
    epoch_hour,
    epoch_month,
    epoch_weekday,
    epoch_year,
)

__all__ = [
    "creation_month", "day_bound", "decimal_digits", "epoch_date", "epoch_day",
    "epoch_hour", "epoch_month", "epoch_weekday", "epoch_year", "is_hex_address",
    "mean_as_double", "normalize_address",
]
