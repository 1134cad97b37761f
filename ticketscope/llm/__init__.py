"""Operators that prepare text corpora for training language models.

Each module holds one operator working on DataFrames; ``corpus`` has one
entry point per operator over a folder of tables.  Nothing else in the
library depends on this subpackage.
"""
