"""Predefined jobs. Each takes a SparkSession and a directory, and returns a DataFrame.

Most read tables from a data directory (see `pinglake.sources.tables`). Jobs that write take an
``output`` directory, which defaults to a new one under the cluster's shared directory.

Each ``<name>_sql`` module is an independent reference implementation of ``<name>`` in plain DuckDB
SQL over the same tables. The tests compare job results against it.
"""
