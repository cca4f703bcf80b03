"""Raw export lines: routing mixed transfer and contract lines.

Lines are split on every comma (quotes have no meaning) with Spark's native
``split``; fields are checked with patterns and converted with ``try_cast``,
so a malformed line is dropped and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import top_k

WEI_TYPE = "decimal(38,0)"
TRANSFER_FIELDS = 7
CONTRACT_FIELDS = 5
# Base-10 integer; a finite decimal number, plain or in exponent notation.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What nearly all amounts look like; others are taken apart digit by digit.
PLAIN_PATTERN = r"^[0-9]{1,38}\z"
BOOLEAN_PATTERN = r"^(?i)(true|false)\z"


def split_fields(line) -> Column:
    """All comma-separated fields of a line, empty ones kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _without_return(line: Column) -> Column:
    """A line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _number_parts(text: Column) -> tuple[Column, Column, Column]:
    """Of a number text: all its digits, how many are decimals, and its
    exponent (held to a trillion, beyond which nothing changes)."""
    form = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
    whole, decimals, exponent = (F.regexp_extract(text, form, i) for i in (1, 2, 3))
    far = F.when(exponent.startswith("-"), -10 ** 12).otherwise(10 ** 12)
    power = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int").cast("bigint"), far))
    return F.concat(whole, decimals), F.length(decimals), power


def _is_whole_number(text: Column) -> Column:
    """True for a finite number text whose value is a whole number.

    Zero always is; otherwise the trailing zeros of all digits must cover the
    decimals that the exponent leaves.  Decided on the text, so nothing is
    rounded and no exponent is written out.
    """
    digits, decimals, power = _number_parts(text)
    zeros = F.length(digits) - F.length(F.regexp_replace(digits, r"0+\z", ""))
    whole = text.rlike(NUMBER_PATTERN) & (digits.rlike(r"^0*\z") | (decimals - power <= zeros))
    return F.when(text.rlike(PLAIN_PATTERN), True).otherwise(whole)


def _wei(text: Column) -> Column:
    """A number text as whole Wei, rounded half up; NULL if it does not fit.

    Values below 0.1 are 0 and values too large are NULL without a conversion,
    whose time would grow with the exponent.
    """
    digits, decimals, power = _number_parts(text)
    # The value is below ten to this power and, unless zero, at least a tenth of it.
    size = F.length(F.regexp_replace(digits, "^0+", "")) - decimals + power
    small = digits.rlike(r"^0*\z") | (size < 0)
    return (F.when(text.rlike(PLAIN_PATTERN), text.try_cast(WEI_TYPE)).when(small, F.lit(0).cast(WEI_TYPE))
            .when(size <= 38, F.when(size.between(0, 38), text).try_cast(WEI_TYPE)))


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Typed transfer and contract records from raw mixed export lines.

    One trailing carriage return is removed.  A transfer is a 7-field line
    whose block number, gas, gas price and time are base-10 integers and
    whose value is a finite whole number (plain or exponent form); an empty
    recipient is NULL.  A contract is a 5-field line whose two token flags
    are true/false (any case) and whose block number is an integer.  Every
    other line, headers included, is dropped.

    Columns: ``kind, block_number, address, from_address, value``.
    """
    f = _line_fields()
    kind, t_block, c_block = _line_kind(), f[0].try_cast("bigint"), f[3].try_cast("bigint")
    typed = lines.select(
        kind.alias("kind"),
        F.when(kind == "transfer", t_block).otherwise(c_block).alias("block_number"),
        F.when(kind == "transfer", F.when(f[2] != "", f[2])).otherwise(f[0]).alias("address"),
        F.when(kind == "transfer", f[1]).alias("from_address"),
        F.when(kind == "transfer", _wei(f[3])).alias("value"))
    return typed.where(F.col("kind").isNotNull())


def _line_fields() -> list[Column]:
    fields = split_fields(_without_return(F.col("line")))
    return [_field(fields, i) for i in range(TRANSFER_FIELDS)]


def _line_kind() -> Column:
    """``transfer``, ``contract`` or NULL for a raw line (see
    :func:`parse_ledger_lines`)."""
    f, n = _line_fields(), F.size(split_fields(_without_return(F.col("line"))))

    def is_int(c: Column) -> Column:
        return c.rlike(INTEGER_PATTERN)

    t_block = f[0].try_cast("bigint")
    transfer = ((n == TRANSFER_FIELDS) & is_int(f[0]) & t_block.isNotNull()
                & is_int(f[4]) & is_int(f[5]) & is_int(f[6]) & _is_whole_number(f[3])
                & _wei(f[3]).isNotNull())
    c_block = f[3].try_cast("bigint")
    contract = ((n == CONTRACT_FIELDS) & f[1].rlike(BOOLEAN_PATTERN) & f[2].rlike(BOOLEAN_PATTERN)
                & is_int(f[3]) & c_block.isNotNull())
    return F.when(F.coalesce(transfer, F.lit(False)), F.lit("transfer")).when(
        F.coalesce(contract, F.lit(False)), F.lit("contract"))


HEADERS = ("block_number,from_address,to_address,value,gas,gas_price,block_timestamp",
           "address,is_erc20,is_erc721,block_number,block_timestamp")


def ledger_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that :func:`parse_ledger_lines` drops, as stored, with the
    reason: ``header``, ``field_count`` (neither 5 nor 7) or ``bad_field``."""
    text = _without_return(F.col("line"))
    reason = (F.when(text.isin(*HEADERS), "header")
              .when(~F.size(split_fields(text)).isin(TRANSFER_FIELDS, CONTRACT_FIELDS), "field_count")
              .otherwise("bad_field"))
    return lines.where(_line_kind().isNull()).select("line", reason.alias("reason"))


def read_mixed_records(lines: DataFrame) -> DataFrame:
    """Route raw lines by field count, as the two-step top-contracts job does.

    A 7-field line whose 4th field is a finite number (plain or exponent
    form; NaN, blank, hex and words reject it) is a transfer to its 3rd field
    as raw text, empty allowed, with the amount rounded half up to whole Wei.
    A 5-field line whose first field is not ``address`` is a contract record.
    Columns: ``kind`` ('transfer' or 'contract'), ``address``, ``value``.
    """
    fields = split_fields("line")
    n = F.size(fields)
    amount = _field(fields, 3)
    transfer = (n == TRANSFER_FIELDS) & amount.rlike(NUMBER_PATTERN)
    contract = (n == CONTRACT_FIELDS) & (_field(fields, 0) != F.lit("address"))
    kind = F.when(F.coalesce(transfer, F.lit(False)), F.lit("transfer")).when(
        F.coalesce(contract, F.lit(False)), F.lit("contract"))
    return (lines.select(kind.alias("kind"),
                         F.when(kind == "transfer", _field(fields, 2))
                         .otherwise(_field(fields, 0)).alias("address"),
                         F.when(kind == "transfer", _wei(amount)).alias("value"))
            .where(F.col("kind").isNotNull()))


def top_contracts_from_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct contract addresses of a mixed export that received the
    most Wei; idle contracts score 0 and repeated contract lines count once.

    Transfers are summed per recipient before meeting the distinct contract
    addresses, so the join sees one row per address.
    """
    recs = read_mixed_records(lines)
    totals = (recs.where(F.col("kind") == "transfer").groupBy("address")
              .agg(F.sum("value").alias("total_value")))
    members = recs.where(F.col("kind") == "contract").select("address").distinct()
    joined = members.join(totals, "address", "left")
    scored = joined.select("address",
                           F.coalesce("total_value", F.lit(0).cast(WEI_TYPE)).alias("total_value"))
    return top_k(scored, "total_value", k, ["address"])


_INT = "'^[+-]?[0-9]+$'"
_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PARSE_LEDGER_LINES_SQL = f"""
WITH s AS (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM ledger_lines),
w AS (
  SELECT f, regexp_extract(f[4], '^[+-]?([0-9]*)\\.?([0-9]*)([eE]([+-]?[0-9]+))?$', 1) AS whole,
         regexp_extract(f[4], '^[+-]?([0-9]*)\\.?([0-9]*)([eE]([+-]?[0-9]+))?$', 2) AS decimals,
         coalesce(TRY_CAST(nullif(regexp_extract(f[4], '[eE]([+-]?[0-9]+)$', 1), '') AS INTEGER), 0) AS expo
  FROM s),
k AS (
  SELECT f, CASE
    WHEN len(f) = 7 AND regexp_matches(f[1], {_INT}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_matches(f[5], {_INT}) AND regexp_matches(f[6], {_INT})
         AND regexp_matches(f[7], {_INT}) AND regexp_matches(f[4], {_NUM})
         AND (rtrim(whole || decimals, '0') = ''
              OR length(decimals) - expo <= length(whole || decimals) - length(rtrim(whole || decimals, '0'))) AND TRY_CAST(f[4] AS DECIMAL(38,0)) IS NOT NULL THEN 'transfer'
    WHEN len(f) = 5 AND regexp_matches(f[2], '^(?i)(true|false)$')
         AND regexp_matches(f[3], '^(?i)(true|false)$') AND regexp_matches(f[4], {_INT})
         AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL THEN 'contract' END AS kind
  FROM w)
SELECT kind,
       CASE WHEN kind = 'transfer' THEN TRY_CAST(f[1] AS BIGINT) ELSE TRY_CAST(f[4] AS BIGINT) END AS block_number,
       CASE WHEN kind = 'transfer' THEN nullif(f[3], '') ELSE f[1] END AS address,
       CASE WHEN kind = 'transfer' THEN f[2] END AS from_address,
       CASE WHEN kind = 'transfer' THEN TRY_CAST(f[4] AS DECIMAL(38,0)) END AS value
FROM k WHERE kind IS NOT NULL
"""

TOP_CONTRACTS_FROM_RAW_LINES_SQL = f"""
WITH s AS (SELECT string_split(line, ',') AS f FROM ledger_lines),
r AS (
  SELECT CASE WHEN len(f) = 7 AND regexp_matches(f[4], {_NUM}) THEN 'transfer'
              WHEN len(f) = 5 AND f[1] <> 'address' THEN 'contract' END AS kind,
         CASE WHEN len(f) = 7 THEN f[3] ELSE f[1] END AS address,
         CASE WHEN len(f) = 7 THEN TRY_CAST(f[4] AS DECIMAL(38,0)) END AS value
  FROM s),
t AS (SELECT address, sum(value) AS total FROM r WHERE kind = 'transfer' GROUP BY 1),
c AS (SELECT DISTINCT address FROM r WHERE kind = 'contract')
SELECT c.address, coalesce(t.total, 0)::DECIMAL(38,0) AS total_value
FROM c LEFT JOIN t ON c.address = t.address
ORDER BY total_value DESC, c.address ASC LIMIT 10
"""
