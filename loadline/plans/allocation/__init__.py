"""Fleet-wide allocation plans using career-based capacities, and reports on their outcomes."""
