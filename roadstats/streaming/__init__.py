"""Structured Streaming over export files as they arrive: exactly-once
deduplication, running counts and alerts that survive restarts."""
