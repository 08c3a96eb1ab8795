"""Input sources. Each provides JSON text in `payload`, plus source-specific metadata columns."""
