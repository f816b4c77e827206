"""Merge batches into the four raw tables."""
