"""Structured Streaming jobs over the readings topic and the landed feed."""
