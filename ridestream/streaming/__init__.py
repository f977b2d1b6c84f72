"""Structured Streaming flows: archives, alerts, idempotent merges, windows, and the app."""
