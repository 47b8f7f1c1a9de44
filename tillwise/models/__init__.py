"""Models trained on purchase history, each evaluated on held-out data."""
