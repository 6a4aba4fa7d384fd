"""Batch jobs that write to the lake: merges, Gold and mart builds, the quality-gated refresh and repairs."""
