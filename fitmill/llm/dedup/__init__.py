"""Near-duplicate document removal and exact substring deduplication."""
