"""Structured Streaming jobs that keep the batch jobs' results current as data arrives."""
