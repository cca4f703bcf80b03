"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents, vectors or
conversations; ``jobs`` applies them to the tables of a folder.  Python
functions that run inside tasks are imported from this package, so it must be
installed on the executors (or shipped with ``--py-files``).
"""
