"""Batch jobs that read tables, apply the operators and publish tables."""
