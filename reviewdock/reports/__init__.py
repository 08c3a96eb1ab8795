"""Read-only batch reports on reviews and stream health."""
