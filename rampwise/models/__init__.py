"""ML models for lateness, delay, score weights, workload clusters and request categories."""
