"""I/O for input tables, the versioned store, scratch storage and databases."""
