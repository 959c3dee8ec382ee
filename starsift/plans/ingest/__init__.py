"""Queries that load, ingest and export reviews."""
