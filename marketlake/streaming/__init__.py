"""Structured Streaming queries over the tick and bar topics."""
