"""Continuous ingest of extract files as they arrive."""
