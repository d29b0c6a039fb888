"""Batch jobs that load, maintain, audit and analyse the warehouse.

A public function that takes ``(spark, data)`` is a read-only query: it reads the tables in the
folder ``data`` and returns a DataFrame. ``data`` may also be a dict of DataFrames keyed by table
name.
"""
