"""Text analytics for customer searches, comments and documents."""
