"""Structured Streaming jobs: per-key state, windowed aggregates and sinks.

Every job reads a streaming DataFrame, writes through a sink with a checkpoint
location (so a restarted job resumes without loss or repeats) and returns the
started query. The batch operators with the same names compute the same rows.
"""
