"""Structured Streaming versions of the batch flows."""
