"""Continuous and batch-incremental cleaning of landed payloads."""
