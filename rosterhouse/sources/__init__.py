"""Readers and writers: source tables, extract files, published layers and sinks."""
