"""Evaluation metrics for scored rows. Each function returns one row per group, computed in a single aggregation."""
