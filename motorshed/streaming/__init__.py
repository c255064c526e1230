"""Incremental scoring of person rows as they arrive, with restartable checkpoints."""
