"""Structured Streaming jobs over the push feed."""
