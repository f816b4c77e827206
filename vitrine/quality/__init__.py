"""Data quality checks, audits and repairs for feeds, batches and stored tables."""
