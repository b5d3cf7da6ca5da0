"""Batch jobs that read inputs, persist intermediate stages and write outputs."""
