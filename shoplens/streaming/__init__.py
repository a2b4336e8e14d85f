"""Structured Streaming jobs over the view, review and record streams."""
