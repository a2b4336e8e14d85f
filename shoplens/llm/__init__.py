"""Preparing text, pages and embeddings for training language models.

Each module holds one operator on DataFrames and the query that applies it to
the stored tables. Nothing else in the library depends on this subpackage.
"""
