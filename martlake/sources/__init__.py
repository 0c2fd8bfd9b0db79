"""Readers for landed raw data, prepared tables and stored definitions."""
