"""Predefined queries over a payment data folder. Each takes ``(spark, data_dir)``.

Queries that write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with the equivalent
DuckDB SQL, and the tests check that both produce the same results.
"""
