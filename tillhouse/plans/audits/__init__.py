"""Data quality checks on the inputs, and metrics for tuning the jobs."""
