"""Batch jobs: each reads a directory of tables, combines operators and returns one DataFrame.

Jobs that apply a saved model load it from ``model_dir``, by default alongside the data. Jobs that
output tables write them to ``out_dir``, by default a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain DuckDB SQL reference queries for the corresponding jobs; the tests
validate job output against these queries.
"""
