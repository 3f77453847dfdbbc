"""Readers for delivered tables and the raw JSON-lines feed."""
