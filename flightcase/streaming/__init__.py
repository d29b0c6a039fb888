"""Structured Streaming jobs that update tables incrementally as flights and case records arrive.

Each job takes streaming DataFrames and returns a ``DataStreamWriter``; the caller adds a
checkpoint location and a trigger, and starts it. Rows may arrive months late and must still be
processed, so no job sets a watermark. The functions that take ``(spark, data)`` replay stored
tables through a job and return its final result.
"""
