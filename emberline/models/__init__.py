"""Statistical models: temperature baselines, sensor clustering and order timeout risk."""
