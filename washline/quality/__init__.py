"""Detect and repair data quality issues in the raw tables that cause missing or duplicate campaign targets."""
