"""The three anomaly detectors and their weighted ensemble."""
