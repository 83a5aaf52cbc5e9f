"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (a DataFrame and column
names in, a DataFrame out) and the named job that applies it to a folder of tables.
"""
