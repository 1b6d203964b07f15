"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and one
function of ``(spark, folder)`` that applies it to a folder of stored tables.
Nothing outside this package depends on it.
"""
