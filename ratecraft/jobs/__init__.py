"""Batch jobs that read and write caller-supplied paths. Each is safe to interrupt and rerun."""
