"""Models trained on journal and stay data and evaluated on held-out data."""
