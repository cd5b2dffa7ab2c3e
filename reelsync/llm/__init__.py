"""Operators that turn a corpus of documents into training data for language models.

Each module implements one DataFrame operator. ``jobs`` applies them to a directory of Parquet tables.
Nothing else in the library depends on this package.
"""
