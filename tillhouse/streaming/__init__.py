"""Shared streaming utilities: job startup, and aggregations and joins that handle late-arriving changes."""
