"""Predefined queries on a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a new store in the session's checkpoint folder and never modify the dataset.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL, which
is a reference implementation and not optimized for scale. The tests compare the two.
"""
