"""Toxicity scoring by weak supervision."""
