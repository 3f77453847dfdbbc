"""Structured Streaming jobs: feed ingest, feature-store upkeep, request answering."""
