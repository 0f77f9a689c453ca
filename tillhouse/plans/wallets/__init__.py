"""Wallet transfers."""
