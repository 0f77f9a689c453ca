"""Input sources: stored tables, message topics, and the shop's two raw data formats."""
