"""Operators that prepare a text corpus for training language models.

Row-level operators are column functions: they add no shuffle and leave other columns unchanged.
Cross-row operators take a DataFrame and input column names, ignore all other columns, and return a
new DataFrame. ``queries`` applies each operator to a directory of tables.
"""
