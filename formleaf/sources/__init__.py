"""Payload sources and table storage."""
