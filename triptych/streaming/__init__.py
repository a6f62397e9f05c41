"""Restartable Structured Streaming jobs that share their operators with the batch jobs."""
