"""Structured Streaming utilities and jobs that maintain live metrics."""
