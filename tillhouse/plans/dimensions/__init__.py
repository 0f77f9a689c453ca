"""Dimension tables: change log sync, denormalization, lookups and history tracking."""
