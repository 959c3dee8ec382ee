"""LLM enrichment queries."""
