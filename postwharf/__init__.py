"""Spark jobs that ingest social posts, load them into an hourly star schema and report on them."""

__version__ = "0.1.0"
