"""Operators for preparing text corpora: cleaning, filtering, deduplication, search, encoding.

Each module holds one operator as a function of DataFrames, and beside it the
job that applies the operator to the stored tables.
"""
