"""End-to-end jobs that produce models, metrics and predictions from payment or trip data."""
