"""Text mining and machine learning queries."""
