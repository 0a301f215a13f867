"""Supervised learning on large tables with Spark: load, clean, sample, fit, score and evaluate."""

__version__ = "0.1.0"
