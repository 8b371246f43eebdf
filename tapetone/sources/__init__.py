"""Readers and writers for landing feeds, stored tables, result tables and SQL databases."""
