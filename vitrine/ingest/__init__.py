"""Transform landed API responses into batches of listings, prices and audience stats."""
