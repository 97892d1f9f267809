"""Restartable Structured Streaming jobs over item feeds and point feeds."""
