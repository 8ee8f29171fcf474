"""Spark ML models for campaign optimization, trained and evaluated on a time-based split."""
