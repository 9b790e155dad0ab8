"""Auditing and evaluating A/B experiments."""
