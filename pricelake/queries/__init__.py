"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write use a new lake in
the cluster's scratch space, never `data_dir`, so they act as dry runs of the real jobs. The
`*_sql` modules provide independent DuckDB SQL reference implementations for the tests.
"""
