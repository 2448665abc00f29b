"""Structured Streaming versions of the ingest, reconciliation and audit jobs."""
