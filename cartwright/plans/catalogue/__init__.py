"""Product search and matching by title."""
