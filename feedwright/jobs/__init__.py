"""Feed and validation jobs for a bank's credit-risk warehouse, built on the rest of the library.

Each job takes a session and ``data_dir``, a folder of Parquet tables, and returns its report as a DataFrame. Jobs
that write files also take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

``slices/`` contains the feeds' Spark SQL queries. ``expected/`` defines the expected job results in DuckDB SQL.
"""
