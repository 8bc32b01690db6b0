"""Incremental loads and streaming aggregates of the claim feeds and access log."""
