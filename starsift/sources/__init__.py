"""Readers for landed data, and the tables maintained by the jobs."""
