"""Structured Streaming jobs: incremental ingest, manifests, running counts and de-duplication."""
