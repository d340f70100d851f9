"""Training, scoring and explaining the risk, anomaly and sequence models."""
