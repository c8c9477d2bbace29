"""Structured Streaming jobs that update tables incrementally.

Late data is never dropped. Every job can be stopped at any point and restarted from its
checkpoint with exactly-once semantics.
"""
