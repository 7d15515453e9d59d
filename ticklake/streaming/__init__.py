"""Structured Streaming pipelines over broker topics and socket frames."""
