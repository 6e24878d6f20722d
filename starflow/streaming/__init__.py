"""Continuous loading of feed files as they land, with Structured Streaming."""
