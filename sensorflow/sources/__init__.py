"""Inputs: sensor tables, text files, message topics and generated readings."""
