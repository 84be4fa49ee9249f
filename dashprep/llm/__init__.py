"""Operators for preparing text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and the
report that applies it to a folder of tables.
"""
