"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. The data directory is read-only: jobs write to the
session's shared scratch directory, and jobs that modify a table in place get a working copy there.
"""
