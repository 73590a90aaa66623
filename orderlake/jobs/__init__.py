"""Batch jobs. Each takes its input and the lake root, publishes atomically, and is idempotent."""
