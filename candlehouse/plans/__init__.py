"""Batch jobs that read a source, apply operators, and write to a caller-specified target."""
