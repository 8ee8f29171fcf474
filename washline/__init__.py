"""Washline selects, publishes and tracks campaign messages for laundry businesses using Spark."""

__version__ = "0.1.0"
