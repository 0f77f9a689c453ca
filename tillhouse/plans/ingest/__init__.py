"""Change data capture (CDC) ingestion into the warehouse: capture, transport and routing."""
