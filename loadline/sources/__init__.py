"""Readers for stored tables, uploaded files and landed parcel service API responses."""
