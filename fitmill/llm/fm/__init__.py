"""A word-level FM-index, built by each task over one shard of text."""
