"""Batch jobs: each reads its inputs, composes operators and publishes stamped outputs."""
