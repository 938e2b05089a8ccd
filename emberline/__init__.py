"""Batch and streaming analytics for sensor, order, login and click events."""

__version__ = "0.1.0"
