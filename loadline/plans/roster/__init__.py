"""Queries on the stored roster, profiles and health snapshots."""
