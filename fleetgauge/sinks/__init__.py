"""Output sinks for Parquet tables, JSON series documents and the metrics service."""
