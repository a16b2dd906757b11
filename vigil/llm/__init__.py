"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames and, at
its end, the job that applies it to a folder of tables.
"""
