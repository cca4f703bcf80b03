"""Ledger analytics on Spark.

DataFrame functions that analyse the transfers, blocks, contracts and scam
reports of a public blockchain ledger: activity over time, top contracts and
miners, gas usage, scam traffic, self-transfer trading, fork windows, data
quality checks, the transfer graph and streaming alerts.

Every analysis is a function from DataFrames to a DataFrame.  Only small
summaries (row counts, convergence measures, a few cluster means) ever reach
the driver, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
