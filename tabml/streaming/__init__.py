"""Structured Streaming jobs: scoring interviews as they arrive."""
