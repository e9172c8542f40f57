"""Structured Streaming jobs that keep keyed tables current from a file feed."""
