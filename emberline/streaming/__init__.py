"""Structured Streaming support for the operators: restarts, state management and late data."""
