"""Training-data preparation over document tables."""
