"""Batch jobs that load, rebuild, validate and prune tables. All jobs are safe to rerun."""
