"""Predictive models built on the store, each evaluated on held-out data against a simple baseline."""
