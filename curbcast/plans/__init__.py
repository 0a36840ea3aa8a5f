"""Batch jobs that read stored data, apply operators and publish the results to a project."""
