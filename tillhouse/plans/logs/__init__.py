"""Archive, validate and clean the raw app log, and split it by event type."""
