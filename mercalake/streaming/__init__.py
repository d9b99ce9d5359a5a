"""Structured Streaming jobs: landed files into bronze, and the collector's post stream."""
