"""Operators that turn raw text into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and
duplicate rows are allowed. Operators that add columns overwrite input columns of the same name and
pass all others through unchanged. Nothing outside this package depends on it.
"""
