"""Detect mistyped prices and evaluate the performance of each detection method."""
