"""Operators that prepare text, page and vector tables for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables of a folder. Nothing else in the library depends on this package.
"""
