"""Review ingestion, store maintenance and completeness audits."""
