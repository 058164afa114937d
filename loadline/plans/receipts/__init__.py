"""Queries on the parcel service's API receipts."""
