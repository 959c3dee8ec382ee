"""Queries that maintain and audit the store."""
