"""Staging models, marts and store reports, derived from the raw tables."""
