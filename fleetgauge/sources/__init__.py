"""Schema definitions and readers for stored, exported and live telemetry."""
