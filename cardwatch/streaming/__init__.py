"""Structured Streaming jobs: ingest, clean, score, publish and keep counters."""
