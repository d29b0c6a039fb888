"""Individual load and report steps, each run in isolation on full tables.

Use them to inspect intermediate results when debugging an unexpected value. They also serve as
short examples of the library's building blocks.
"""
