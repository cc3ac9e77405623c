"""Models trained on telemetry, each persisted with an evaluation report."""
