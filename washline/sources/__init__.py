"""Readers for input tables and writers for the tables that jobs persist."""
