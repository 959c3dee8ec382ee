"""Queries for the review report."""
