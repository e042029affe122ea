"""Batch jobs that load the warehouse. Each returns its output, read back from the written files."""
