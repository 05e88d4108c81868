"""Operators that turn a corpus of web text into training data.

Each module holds one operator over DataFrames; `queries` applies them to
the tables under a source root.
"""
