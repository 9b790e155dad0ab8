"""Sales reports on products, buyers and customer acquisition cost."""
