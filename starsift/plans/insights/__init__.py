"""Analytical queries on ratings, complaints and developer replies."""
