"""Structured Streaming jobs: silver feeds and continuous landing ingest."""
