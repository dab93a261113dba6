"""Structured Streaming jobs for feed capture and incrementally updated tables."""
