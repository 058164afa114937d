"""Queries that train, evaluate or apply the models."""
