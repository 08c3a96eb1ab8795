"""Column expressions and pluggable row functions."""
