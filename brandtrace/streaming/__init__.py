"""Structured Streaming versions of ingest, dedupe, counts and scoring."""
