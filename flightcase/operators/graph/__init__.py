"""Graph algorithms on edge DataFrames with ``source`` and ``target`` id columns.

If the edges also have a ``network`` column, each value identifies a separate graph. All algorithms
run as iterative joins until convergence and support graphs of any size.
"""
