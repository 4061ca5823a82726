"""Incrementally merge new deliveries into stored tables without a full rebuild."""
