"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that wraps a job runs it
in a new scratch directory and returns the output written there.
"""
