"""Fact tables, windowed aggregates and reports for carts, orders, payments and refunds."""
