"""DataFrame transforms used by the collectors, and their shared skew-safe building blocks."""
