"""Readers for the event export and the install-attribution reports."""
