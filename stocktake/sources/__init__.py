"""Readers, writers and clients for external services."""
