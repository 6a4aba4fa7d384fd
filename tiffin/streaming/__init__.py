"""Structured Streaming jobs: the Bronze and Silver streams and the live views."""
