"""Theme reports: tone over time, reach and co-occurrence."""
