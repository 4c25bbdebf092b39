"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that
train tree models accept the number of trees as ``n_trees``. The ``*_sql`` modules contain
equivalent queries in plain DuckDB SQL.
"""
