"""Structured Streaming jobs: run records, curve summaries and node means kept current
as data lands, each resuming from its checkpoint after a stop."""
