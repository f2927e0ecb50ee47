"""Readers and writers for JSON dumps, saved responses, stored tables and SQL databases."""
