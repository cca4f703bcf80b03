"""The four ledger schemas, declared once.

Wei amounts and block difficulty are ``decimal(38,0)`` so that sums stay
exact (a double rounds above 2**53 Wei and a 32-bit int overflows at 2**31);
block numbers, gas and Unix seconds are ``bigint``.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

WEI = DecimalType(38, 0)

TRANSACTIONS = StructType([
    StructField("block_number", LongType(), True),
    StructField("from_address", StringType(), True),
    StructField("to_address", StringType(), True),
    StructField("value", WEI, True),
    StructField("gas", LongType(), True),
    StructField("gas_price", WEI, True),
    StructField("block_timestamp", LongType(), True),
])

CONTRACTS = StructType([
    StructField("address", StringType(), True),
    StructField("is_erc20", BooleanType(), True),
    StructField("is_erc721", BooleanType(), True),
    StructField("block_number", LongType(), True),
    StructField("block_timestamp", StringType(), True),
])

BLOCKS = StructType([
    StructField("number", LongType(), True),
    StructField("hash", StringType(), True),
    StructField("miner", StringType(), True),
    StructField("difficulty", WEI, True),
    StructField("size", LongType(), True),
    StructField("gas_limit", LongType(), True),
    StructField("gas_used", LongType(), True),
    StructField("timestamp", LongType(), True),
    StructField("transaction_count", LongType(), True),
])

# Column order of the scam watch list export; all thirteen are text.
SCAM_COLUMNS = [
    "index", "id", "name", "url", "coin", "category", "subcategory",
    "description", "addresses", "reporter", "status", "ip", "nameservers",
]
SCAMS = StructType([StructField(name, StringType(), True) for name in SCAM_COLUMNS])

LINES = StructType([StructField("line", StringType(), True)])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
CONTRACT_COLUMNS = [f.name for f in CONTRACTS.fields]
BLOCK_COLUMNS = [f.name for f in BLOCKS.fields]
