"""Structured Streaming jobs over file sources, with exactly-once output."""
