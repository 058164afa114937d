"""Queries on the training tables."""
