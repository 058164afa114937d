"""DataFrame transformations for features, coverage, allocation and merges."""
