"""Market analytics built on the raw tables and their history."""
