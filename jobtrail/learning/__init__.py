"""Models learned from telemetry: predictions, clusters, message templates and anomaly scores."""
