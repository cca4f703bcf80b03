"""The ledger analyses, one function per result, from DataFrames to a DataFrame.

Each module also holds, as SQL text, a plain statement of what its results
are (written for DuckDB over views named after the tables), which the tests
use to check the Spark plans.
"""
