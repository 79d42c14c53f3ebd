"""Structured Streaming jobs: replayed archives, topic monitors, ingest and running state."""
