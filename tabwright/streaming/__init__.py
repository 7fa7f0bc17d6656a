"""Structured Streaming jobs that score requests and incrementally update result tables."""
