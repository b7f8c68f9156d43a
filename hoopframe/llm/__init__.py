"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with its own general interface and, beside it,
the job that applies it to the stored tables.
"""
