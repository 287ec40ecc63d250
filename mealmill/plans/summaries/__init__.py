"""Spoken-style summaries of analyses."""
