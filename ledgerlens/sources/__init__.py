"""Typed readers, raw-line parsing, sinks and the load jobs of the ledger tables."""
