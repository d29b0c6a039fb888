"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Other columns are ignored or passed
through, and an output column overwrites any input column of the same name. Empty input produces
empty output. Intermediate tables are written under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
