"""Lazy DataFrame transformations that support both batch and streaming input."""
