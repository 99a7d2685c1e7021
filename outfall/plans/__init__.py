"""Named queries over a data directory containing the raw tables as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its tables
to a new directory under ``spark.checkpoint.dir``. Each query module has a matching ``_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
