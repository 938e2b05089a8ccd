"""Execution strategies that distribute hot keys and large groups across tasks to avoid skew."""
