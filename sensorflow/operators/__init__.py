"""Batch operators over readings, lines and text."""
