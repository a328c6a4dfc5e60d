"""Predefined analyses over a directory of Parquet tables.

Every plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
data also take ``output``, which defaults to a new directory in the shared workspace.
Each plan's ``*_sql`` module holds the equivalent DuckDB SQL, used as a reference in the tests.
"""
