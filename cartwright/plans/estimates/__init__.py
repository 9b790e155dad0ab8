"""Sketch and sampling jobs that trade a small, known error for much lower compute cost."""
