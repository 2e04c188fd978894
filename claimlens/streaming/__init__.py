"""Structured Streaming jobs: continuous extract ingest and settlement totals."""
