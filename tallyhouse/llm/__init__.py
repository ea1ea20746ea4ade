"""Operators that turn a corpus of documents into training data for language models.

The warehouse doesn't depend on this package. See ``README.md`` in this directory for usage.
"""
