"""Readers and writers for the model's tables."""
