"""Structured Streaming jobs: event consumers and incrementally maintained live tables."""
