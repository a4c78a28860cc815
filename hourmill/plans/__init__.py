"""Predefined pipelines over a directory of input tables, each a function of ``(spark, data_dir)``.

A plan never modifies ``data_dir``. Any output is written to a new directory under ``spark.checkpoint.dir``.
Each plan module has a ``*_sql`` counterpart with equivalent DuckDB queries, used by the tests.
"""
