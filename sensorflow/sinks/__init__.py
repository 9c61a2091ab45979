"""Outputs: files, message topics and key-value hashes."""
