"""Streaming queries that process all currently available data."""
