"""Structured Streaming jobs for ingestion, scoring and monitoring.

Each job stores its checkpoint and output tables under one directory. Restarting with the same
directory resumes the job without losing or duplicating rows.
"""
