"""Ledger address checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '0x' followed by 40 hexadecimal digits, either case.
HEX_ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"
LOWER_HEX_ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hex_address(c) -> Column:
    """True when the text is '0x' plus 40 hex digits of either case."""
    return _col(c).rlike(HEX_ADDRESS_PATTERN)


def normalize_address(c) -> Column:
    """Surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def pack_address(c) -> Column:
    """The text of a ledger address as its 20 bytes, for shuffles of many
    addresses.  Any other text is kept, made longer than 20 bytes by a known
    tail; :func:`unpack_address` gives back the text in both cases."""
    text = _col(c)
    return F.when(text.rlike(LOWER_HEX_ADDRESS_PATTERN), F.unhex(F.substring(text, 3, 40))).otherwise(
        F.concat(text.cast("binary"), F.lit(bytes(21))))


def unpack_address(c) -> Column:
    """The text that :func:`pack_address` was given."""
    packed = _col(c)
    return F.when(F.octet_length(packed) == 20, F.concat(F.lit("0x"), F.lower(F.hex(packed)))).otherwise(
        F.substring(packed, F.lit(1), F.octet_length(packed) - 21).cast("string"))
