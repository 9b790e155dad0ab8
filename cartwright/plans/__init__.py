"""Batch jobs, grouped by domain. The SQL file next to each job is its reference query."""
