"""Batch jobs that compose operators and persist their results. Each job is safe to rerun."""
