"""Operators that prepare text corpora for training language models.

Each module implements one operator on plain DataFrames, and ``queries`` applies them to a directory of tables.
Operators select the columns they need up front, so extra input columns have no effect,
regardless of their names. Nothing else in the library depends on this package.
"""
