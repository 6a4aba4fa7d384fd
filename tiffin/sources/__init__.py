"""Data sources and storage: message logs, extracts and lake tables."""
