"""Batch jobs. Each takes its inputs and target tables as arguments and writes its output."""
