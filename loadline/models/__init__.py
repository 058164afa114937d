"""Training, persistence, scoring and evaluation of the capacity models."""
