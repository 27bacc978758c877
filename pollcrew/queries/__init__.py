"""Predefined queries over a folder of input tables.

Each function takes `(spark, data_dir)` and returns a DataFrame. Queries that wrap a full job
also write its outputs to the cluster's shared folder as a one-off run.
"""
