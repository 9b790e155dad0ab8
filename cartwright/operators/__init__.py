"""Domain-independent DataFrame operators that stay parallel on skewed keys."""
