"""Execution planning utilities: size limits, checkpoints, join hints and skew handling."""
