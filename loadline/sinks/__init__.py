"""Idempotent writers for request outboxes, result tables and upserted tables."""
