"""Built-in queries over a study's data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables listed in ``schemas.STUDY_TABLES``. Queries that write files use a
scratch directory; call the jobs in ``scanprep.plans`` to set the output path. The ``*_sql`` modules provide
DuckDB SQL reference implementations that the tests compare the query results against.
"""
