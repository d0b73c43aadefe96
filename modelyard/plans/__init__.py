"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
give it a new output directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent DuckDB SQL to validate the results independently.
"""
