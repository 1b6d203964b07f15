"""Structured Streaming jobs over arriving snapshots."""
