"""Restartable batch jobs that read telemetry, maintain tables and deliver metric points."""
