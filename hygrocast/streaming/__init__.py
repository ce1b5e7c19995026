"""Structured Streaming jobs sharing the batch expressions."""
