"""Readers and writers: raw feeds, typed tables, transactional tables and databases."""
