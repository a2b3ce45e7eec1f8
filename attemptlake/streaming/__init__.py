"""Structured Streaming ingest of landed feed batches."""
