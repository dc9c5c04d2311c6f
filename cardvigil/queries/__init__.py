"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is an export: a directory of Parquet tables (see ``cardvigil.sources.export``). It is
treated as read-only. Jobs that write data create a new warehouse under ``spark.checkpoint.dir`` and
return the results read back from it.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL queries for the tests.
"""
