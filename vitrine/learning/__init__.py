"""Machine learning models trained on listings, audience stats and rank history."""
