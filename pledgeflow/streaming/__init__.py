"""Structured Streaming jobs: restartable word counts, preparation, CSV ingest and scoring."""
