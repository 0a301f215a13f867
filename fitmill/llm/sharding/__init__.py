"""Partition a corpus into equal-sized shards of similar documents."""
