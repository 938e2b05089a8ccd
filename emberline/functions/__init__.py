"""Column expressions: value helpers, time arithmetic, labels and payload formats."""
