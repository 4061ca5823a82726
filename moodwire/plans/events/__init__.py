"""Reports on event coverage, actors and locations."""
