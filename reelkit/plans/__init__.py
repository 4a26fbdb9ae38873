"""Batch jobs that read inputs, apply operators and store the result in a warehouse."""
