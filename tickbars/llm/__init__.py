"""Operators for preparing text corpora: deduplication, filtering, tokenising and sharding.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to the tables of a data folder.  The rest of the package does not depend on this one.
"""
