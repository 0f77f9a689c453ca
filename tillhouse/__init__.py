"""Tillhouse: a streaming e-commerce data warehouse built on Spark SQL and Structured Streaming."""

__version__ = "0.1.0"
