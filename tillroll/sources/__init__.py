"""Sources and sinks: parquet input tables, CSV export lines, layer tables."""
