"""Structured Streaming jobs that keep era tables and exposures current."""
