"""Queries that apply the library to a health insurer's tables.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` contains the tables as
``<name>.parquet``. Queries that write files use a new directory in the shared workspace.
If a query can be expressed in SQL, the equivalent DuckDB statement is defined next to it as ``<NAME>_SQL``.
"""
