"""Queries on the daily history and its files."""
