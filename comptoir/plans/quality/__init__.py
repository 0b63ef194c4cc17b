"""Data quality checks for the stored star schema, plus profiling and anomaly detection for the raw sources."""
