"""Counters, the dashboard and usage statistics."""
