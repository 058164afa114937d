"""Business rules as native column expressions."""
