"""Ingestion of raw feed lines into typed tables, and data quality checks on the feeds."""
