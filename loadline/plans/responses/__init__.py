"""Queries on the raw API responses fetched by depot runs."""
