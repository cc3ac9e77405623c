"""Structured Streaming implementations of the collectors and alerts."""
