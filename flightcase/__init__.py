"""A PySpark warehouse for studying air traffic alongside epidemic case counts."""
