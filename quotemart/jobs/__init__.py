"""Batch jobs that read input directories, apply operators and publish results atomically."""
