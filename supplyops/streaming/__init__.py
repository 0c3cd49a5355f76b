"""Structured Streaming: keep clean tables and running reports current as raw rows arrive."""
