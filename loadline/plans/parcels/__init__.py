"""Queries on new and waiting parcels."""
